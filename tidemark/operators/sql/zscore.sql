-- Standard score against the sample since 2012-11-28.
WITH st AS (
    SELECT asset, series, avg(value) AS m, stddev_samp(value) AS sd, count(value) AS n
    FROM onchain_long
    WHERE value IS NOT NULL AND date >= DATE '2012-11-28'
    GROUP BY asset, series
)
SELECT l.asset, l.series, l.date,
       CASE WHEN l.value IS NOT NULL AND l.date >= DATE '2012-11-28' AND st.n >= 2 AND st.sd <> 0
            THEN (l.value - st.m) / st.sd END AS zscore
FROM onchain_long AS l
LEFT JOIN st ON st.asset = l.asset AND st.series = l.series
