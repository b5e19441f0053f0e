-- Change of every series over the days whose midnight lies inside each completed difficulty period.
WITH epochs AS (
    SELECT l.asset, l.height, p.timestamp AS start_ts, l.timestamp - 600 AS end_ts
    FROM canonical_chain AS l
    JOIN canonical_chain AS p ON p.asset = l.asset AND p.height = l.height - 2016
    WHERE l.height % 2016 = 0
),
rows_ AS (
    SELECT e.asset, e.height, s.series, s.date, s.value
    FROM epochs AS e
    JOIN onchain_long AS s
      ON s.asset = e.asset
     AND epoch_ms(s.date) / 1000 >= e.start_ts
     AND epoch_ms(s.date) / 1000 <= e.end_ts
),
agg AS (
    SELECT asset, height, series, min(date) AS start_date, max(date) AS end_date,
           arg_min_null(value, date) AS first_value, arg_max_null(value, date) AS last_value
    FROM rows_ GROUP BY asset, height, series
)
SELECT asset, height, series, start_date, end_date, first_value, last_value,
       round_even(100 * (last_value - first_value) / NULLIF(first_value, 0) * 100, 0) / 100 + 0.0 AS change_pct
FROM agg
