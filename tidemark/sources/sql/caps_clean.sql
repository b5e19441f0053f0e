-- Snapshots of catalogue tickers, normalised, one row per (ticker, captured_at); the largest non-null cap.
SELECT upper(trim(s.ticker)) AS ticker, s.captured_at, max(s.market_cap) AS market_cap
FROM cap_snapshots AS s
WHERE upper(trim(s.ticker)) IN (SELECT ticker FROM instruments)
GROUP BY 1, 2
