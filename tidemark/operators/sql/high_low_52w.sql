-- Min and max of non-null values dated within the trailing 364 days.
SELECT asset, series, date,
       min(value) OVER w AS low_52w,
       max(value) OVER w AS high_52w
FROM onchain_long
WINDOW w AS (PARTITION BY asset, series ORDER BY date RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND CURRENT ROW)
