-- Each stock's latest cap repeated on every day from the start date to the report date.
WITH latest AS (
    SELECT ticker, arg_max(market_cap, captured_at) AS market_cap
    FROM caps_clean
    WHERE market_cap IS NOT NULL AND captured_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
      AND ticker IN (SELECT ticker FROM instruments WHERE category = 'stock')
    GROUP BY ticker
)
SELECT ticker, CAST(unnest(generate_series(DATE '2011-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS date, market_cap
FROM latest
