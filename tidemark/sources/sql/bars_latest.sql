-- Current bar per (ticker, venue, date): the delivery with the greatest loaded_at, NaN as NULL.
SELECT
    ticker,
    venue,
    date,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
    loaded_at
FROM (SELECT DISTINCT * FROM price_bars)
QUALIFY row_number() OVER (PARTITION BY ticker, venue, date ORDER BY loaded_at DESC) = 1
