-- Sample standard deviation of the last n returns times sqrt(periods per year), for n in 30, 90, 180, 365.
WITH s AS (
    SELECT ticker, date, periods_per_year,
           count(r) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS c30,
           stddev_samp(r) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
           count(r) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS c90,
           stddev_samp(r) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS s90,
           count(r) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 179 PRECEDING AND CURRENT ROW) AS c180,
           stddev_samp(r) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 179 PRECEDING AND CURRENT ROW) AS s180,
           count(r) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) AS c365,
           stddev_samp(r) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) AS s365
    FROM daily_returns
)
SELECT ticker, CAST(w.n AS INTEGER) AS window, date,
       CASE w.n WHEN 30 THEN CASE WHEN c30 = 30 THEN s30 END
                WHEN 90 THEN CASE WHEN c90 = 90 THEN s90 END
                WHEN 180 THEN CASE WHEN c180 = 180 THEN s180 END
                ELSE CASE WHEN c365 = 365 THEN s365 END END * sqrt(periods_per_year) AS volatility
FROM s CROSS JOIN (VALUES (30), (90), (180), (365)) AS w(n)
