-- Catalogue tickers without any non-null close since the start date.
SELECT ticker, category FROM instruments
WHERE ticker NOT IN (
    SELECT ticker FROM price_bars WHERE close IS NOT NULL AND NOT isnan(close) AND date >= DATE '2011-01-01'
)
