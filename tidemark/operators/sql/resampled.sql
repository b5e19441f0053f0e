-- Closes on each ticker's gap-free calendar; an inserted day carries the previous present day's close.
WITH cal AS (
    SELECT ticker, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM daily_close
    GROUP BY ticker
),
marked AS (
    SELECT cal.ticker, cal.date, d.close, d.date IS NULL AS filled,
           count(d.date) OVER (PARTITION BY cal.ticker ORDER BY cal.date) AS grp
    FROM cal LEFT JOIN daily_close AS d ON d.ticker = cal.ticker AND d.date = cal.date
)
SELECT ticker, date,
       first_value(close) OVER (PARTITION BY ticker, grp ORDER BY date) AS close,
       filled
FROM marked
