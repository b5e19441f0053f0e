-- First and last calendar row of each series with their values, NULL included.
SELECT asset, series,
       min(date) AS first_date, arg_min_null(value, date) AS first_value,
       max(date) AS last_date, arg_max_null(value, date) AS last_value
FROM onchain_long
GROUP BY asset, series
