-- Mean return times n and sample std times sqrt(n) over the last n = years * periods-per-year returns.
SELECT ticker, CAST(years AS INTEGER) AS years, date, expected_return, stddev
FROM (
    SELECT ticker, 1 AS years, date,
           CASE WHEN count(r) OVER w252_1 = 252 THEN avg(r) OVER w252_1 * 252 END AS expected_return,
           CASE WHEN count(r) OVER w252_1 = 252 THEN stddev_samp(r) OVER w252_1 * sqrt(252) END AS stddev
    FROM daily_returns WHERE periods_per_year = 252
    WINDOW w252_1 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
    UNION ALL
    SELECT ticker, 2 AS years, date,
           CASE WHEN count(r) OVER w252_2 = 504 THEN avg(r) OVER w252_2 * 504 END AS expected_return,
           CASE WHEN count(r) OVER w252_2 = 504 THEN stddev_samp(r) OVER w252_2 * sqrt(504) END AS stddev
    FROM daily_returns WHERE periods_per_year = 252
    WINDOW w252_2 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 503 PRECEDING AND CURRENT ROW)
    UNION ALL
    SELECT ticker, 3 AS years, date,
           CASE WHEN count(r) OVER w252_3 = 756 THEN avg(r) OVER w252_3 * 756 END AS expected_return,
           CASE WHEN count(r) OVER w252_3 = 756 THEN stddev_samp(r) OVER w252_3 * sqrt(756) END AS stddev
    FROM daily_returns WHERE periods_per_year = 252
    WINDOW w252_3 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 755 PRECEDING AND CURRENT ROW)
    UNION ALL
    SELECT ticker, 4 AS years, date,
           CASE WHEN count(r) OVER w252_4 = 1008 THEN avg(r) OVER w252_4 * 1008 END AS expected_return,
           CASE WHEN count(r) OVER w252_4 = 1008 THEN stddev_samp(r) OVER w252_4 * sqrt(1008) END AS stddev
    FROM daily_returns WHERE periods_per_year = 252
    WINDOW w252_4 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1007 PRECEDING AND CURRENT ROW)
    UNION ALL
    SELECT ticker, 1 AS years, date,
           CASE WHEN count(r) OVER w365_1 = 365 THEN avg(r) OVER w365_1 * 365 END AS expected_return,
           CASE WHEN count(r) OVER w365_1 = 365 THEN stddev_samp(r) OVER w365_1 * sqrt(365) END AS stddev
    FROM daily_returns WHERE periods_per_year = 365
    WINDOW w365_1 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 364 PRECEDING AND CURRENT ROW)
    UNION ALL
    SELECT ticker, 2 AS years, date,
           CASE WHEN count(r) OVER w365_2 = 730 THEN avg(r) OVER w365_2 * 730 END AS expected_return,
           CASE WHEN count(r) OVER w365_2 = 730 THEN stddev_samp(r) OVER w365_2 * sqrt(730) END AS stddev
    FROM daily_returns WHERE periods_per_year = 365
    WINDOW w365_2 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 729 PRECEDING AND CURRENT ROW)
    UNION ALL
    SELECT ticker, 3 AS years, date,
           CASE WHEN count(r) OVER w365_3 = 1095 THEN avg(r) OVER w365_3 * 1095 END AS expected_return,
           CASE WHEN count(r) OVER w365_3 = 1095 THEN stddev_samp(r) OVER w365_3 * sqrt(1095) END AS stddev
    FROM daily_returns WHERE periods_per_year = 365
    WINDOW w365_3 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1094 PRECEDING AND CURRENT ROW)
    UNION ALL
    SELECT ticker, 4 AS years, date,
           CASE WHEN count(r) OVER w365_4 = 1460 THEN avg(r) OVER w365_4 * 1460 END AS expected_return,
           CASE WHEN count(r) OVER w365_4 = 1460 THEN stddev_samp(r) OVER w365_4 * sqrt(1460) END AS stddev
    FROM daily_returns WHERE periods_per_year = 365
    WINDOW w365_4 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1459 PRECEDING AND CURRENT ROW)
)
