-- Percent change against the value 365 rows earlier.
SELECT asset, series, date,
       100 * (value / NULLIF(lag(value, 365) OVER (PARTITION BY asset, series ORDER BY date), 0) - 1) AS yoy_change_pct
FROM onchain_long
