-- Value, twelve changes, percentile rank and z-score per series and date (statistics since 2012-11-28).
WITH s AS (
    SELECT asset, series, date, value
    FROM onchain_long
    WHERE value IS NOT NULL AND date >= DATE '2012-11-28'
),
r AS (
    SELECT asset, series, date,
           (rank() OVER (PARTITION BY asset, series ORDER BY value)
            + count(*) OVER (PARTITION BY asset, series ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
           / 2.0 / count(*) OVER (PARTITION BY asset, series) AS pct_rank
    FROM s
),
st AS (
    SELECT asset, series, avg(value) AS m, stddev_samp(value) AS sd, count(value) AS n FROM s GROUP BY asset, series
)
SELECT c.*, r.pct_rank,
       CASE WHEN c.value IS NOT NULL AND c.date >= DATE '2012-11-28' AND st.n >= 2 AND st.sd <> 0
            THEN (c.value - st.m) / st.sd END AS zscore
FROM change_rows AS c
LEFT JOIN r ON r.asset = c.asset AND r.series = c.series AND r.date = c.date
LEFT JOIN st ON st.asset = c.asset AND st.series = c.series
