-- Display colour of every period change: green above zero, red below, black for zero or NULL.
WITH f AS (
    SELECT asset, series, date,
           last_value(value IGNORE NULLS) OVER (PARTITION BY asset, series ORDER BY date
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
    FROM onchain_long
),
c AS (
    SELECT asset, series, CAST(p.period AS INTEGER) AS period, date,
           v / NULLIF(lag(v, p.period) OVER (PARTITION BY asset, series, p.period ORDER BY date), 0) - 1 AS change
    FROM f CROSS JOIN (VALUES (1), (7), (30), (90), (365), (730), (1095), (1460), (1825)) AS p(period)
)
SELECT asset, series, period, date,
       CASE WHEN change > 0 THEN 'green' WHEN change < 0 THEN 'red' ELSE 'black' END AS color
FROM c
