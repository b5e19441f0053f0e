-- Rows of the role tickers on dates where every role ticker has a close.
WITH members AS (SELECT DISTINCT ticker FROM instruments WHERE role IS NOT NULL),
rows_ AS (SELECT r.ticker, r.date, r.close FROM resampled AS r WHERE r.ticker IN (SELECT ticker FROM members)),
good AS (
    SELECT date FROM rows_ WHERE close IS NOT NULL GROUP BY date
    HAVING count(*) = (SELECT count(*) FROM members)
)
SELECT ticker, date, close FROM rows_ WHERE date IN (SELECT date FROM good)
