-- All twelve change measures of every series on every date.
SELECT c.asset, c.series, c.date, c.value,
       c.change_1d, c.change_7d, c.change_30d, c.change_90d, c.change_365d, c.change_730d, c.change_1095d, c.change_1460d, c.change_1825d,
       c.value / NULLIF(y.value, 0) - 1 AS ytd_change,
       c.value / NULLIF(m.value, 0) - 1 AS mtd_change,
       c.yoy_change_pct
FROM (
    SELECT asset, series, date, value,
           v / NULLIF(lag(v, 1) OVER w, 0) - 1 AS change_1d,
           v / NULLIF(lag(v, 7) OVER w, 0) - 1 AS change_7d,
           v / NULLIF(lag(v, 30) OVER w, 0) - 1 AS change_30d,
           v / NULLIF(lag(v, 90) OVER w, 0) - 1 AS change_90d,
           v / NULLIF(lag(v, 365) OVER w, 0) - 1 AS change_365d,
           v / NULLIF(lag(v, 730) OVER w, 0) - 1 AS change_730d,
           v / NULLIF(lag(v, 1095) OVER w, 0) - 1 AS change_1095d,
           v / NULLIF(lag(v, 1460) OVER w, 0) - 1 AS change_1460d,
           v / NULLIF(lag(v, 1825) OVER w, 0) - 1 AS change_1825d,
           100 * (value / NULLIF(lag(value, 365) OVER w, 0) - 1) AS yoy_change_pct
    FROM (
        SELECT asset, series, date, value,
               last_value(value IGNORE NULLS) OVER (PARTITION BY asset, series ORDER BY date
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
        FROM onchain_long
    )
    WINDOW w AS (PARTITION BY asset, series ORDER BY date)
) AS c
LEFT JOIN onchain_long AS y ON y.asset = c.asset AND y.series = c.series AND y.date = date_trunc('year', c.date)
LEFT JOIN onchain_long AS m ON m.asset = c.asset AND m.series = c.series AND m.date = date_trunc('month', c.date)
