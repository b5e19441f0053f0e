-- Exact full-window trailing medians of NVTAdj (730 rows) and NVTAdj90 (365 rows).
WITH numbered AS (
    SELECT asset, series, date, value,
           row_number() OVER (PARTITION BY asset, series ORDER BY date) AS rn,
           CASE series WHEN 'NVTAdj' THEN 730 ELSE 365 END AS window_
    FROM onchain_long
    WHERE series IN ('NVTAdj', 'NVTAdj90')
)
SELECT a.asset, a.series, CAST(a.window_ AS INTEGER) AS window, a.date,
       (SELECT CASE WHEN count(x.value) = a.window_ THEN median(x.value) END
        FROM numbered AS x
        WHERE x.asset = a.asset AND x.series = a.series AND x.rn BETWEEN a.rn - a.window_ + 1 AND a.rn) AS median
FROM numbered AS a
