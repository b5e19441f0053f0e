-- Last non-null value of each series carried forward without limit.
SELECT asset, series, date,
       last_value(value IGNORE NULLS) OVER (PARTITION BY asset, series ORDER BY date
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value_filled
FROM onchain_long
