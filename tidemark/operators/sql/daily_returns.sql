-- Daily returns of forward-filled closes, NULL on a ticker's first date or after a close of 0.
SELECT ticker, date, periods_per_year,
       f / NULLIF(lag(f) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS r,
       row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn
FROM (
    SELECT r.ticker, r.date, i.periods_per_year,
           last_value(r.close IGNORE NULLS) OVER (PARTITION BY r.ticker ORDER BY r.date
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
    FROM resampled AS r JOIN instruments AS i USING (ticker)
)
