-- Fractional change of forward-filled values over 1 to 1825 rows.
WITH f AS (
    SELECT asset, series, date,
           last_value(value IGNORE NULLS) OVER (PARTITION BY asset, series ORDER BY date
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v,
           row_number() OVER (PARTITION BY asset, series ORDER BY date) AS rn
    FROM onchain_long
)
SELECT a.asset, a.series, CAST(p.period AS INTEGER) AS period, a.date,
       a.v / NULLIF(b.v, 0) - 1 AS change
FROM f AS a
CROSS JOIN (VALUES (1), (7), (30), (90), (365), (730), (1095), (1460), (1825)) AS p(period)
LEFT JOIN f AS b ON b.asset = a.asset AND b.series = a.series AND b.rn = a.rn - p.period
