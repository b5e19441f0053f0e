-- Compound annual growth over 730 and 1460 rows; NULL for a negative ratio.
WITH r AS (
    SELECT asset, series, date,
           value / NULLIF(lag(value, 730) OVER w, 0) AS r2,
           value / NULLIF(lag(value, 1460) OVER w, 0) AS r4
    FROM onchain_long
    WINDOW w AS (PARTITION BY asset, series ORDER BY date)
)
SELECT asset, series, CAST(y.years AS INTEGER) AS years, date,
       CASE WHEN (CASE y.years WHEN 2 THEN r2 ELSE r4 END) >= 0
            THEN pow(CASE y.years WHEN 2 THEN r2 ELSE r4 END, 1.0 / y.years) - 1 END AS cagr
FROM r CROSS JOIN (VALUES (2), (4)) AS y(years)
