-- Value 1 and 31 rows back and the difference from it.
SELECT asset, series, CAST(l.lag AS INTEGER) AS lag, date,
       CASE l.lag WHEN 1 THEN lag1 ELSE lag31 END AS lagged,
       value - CASE l.lag WHEN 1 THEN lag1 ELSE lag31 END AS diff
FROM (
    SELECT *, lag(value, 1) OVER w AS lag1, lag(value, 31) OVER w AS lag31
    FROM onchain_long
    WINDOW w AS (PARTITION BY asset, series ORDER BY date)
) AS s
CROSS JOIN (VALUES (1), (31)) AS l(lag)
