-- Tie-averaged rank over the sample since 2012-11-28, divided by the sample size.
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
)
SELECT l.asset, l.series, l.date, r.pct_rank
FROM onchain_long AS l
LEFT JOIN r ON r.asset = l.asset AND r.series = l.series AND r.date = l.date
