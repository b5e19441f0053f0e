-- One close per (ticker, date): the primary venue's close, or the median of all venues' closes.
SELECT
    b.ticker,
    b.date,
    CASE WHEN i.primary_venue IS NOT NULL
         THEN max(CASE WHEN b.venue = i.primary_venue THEN b.close END)
         ELSE median(b.close) END AS close,
    CAST(CASE WHEN i.primary_venue IS NOT NULL
         THEN count(CASE WHEN b.venue = i.primary_venue THEN b.close END)
         ELSE count(b.close) END AS INTEGER) AS venues
FROM bars_latest AS b
JOIN instruments AS i USING (ticker)
GROUP BY b.ticker, b.date, i.primary_venue
