-- Correlation of each role ticker's closes with the flagship's over its last n usable dates.
WITH usable AS (
    SELECT * FROM complete_rows WHERE date <= DATE '2024-12-31'
),
ranked AS (
    SELECT date, row_number() OVER (ORDER BY date DESC) AS rk FROM (SELECT DISTINCT date FROM usable)
),
base AS (
    SELECT u.date, u.close AS x FROM usable AS u
    WHERE u.ticker IN (SELECT ticker FROM instruments WHERE role = 'flagship')
),
j AS (
    SELECT u.ticker, w.n, b.x, u.close AS y
    FROM usable AS u JOIN ranked USING (date) JOIN base AS b USING (date)
    CROSS JOIN (VALUES (7), (30), (90), (365)) AS w(n)
    WHERE ranked.rk <= w.n
),
a AS (
    SELECT ticker, n, count(*) AS c, covar_samp(x, y) AS cv, stddev_samp(x) AS sx, stddev_samp(y) AS sy
    FROM j GROUP BY ticker, n
)
SELECT m.ticker, CAST(w.n AS INTEGER) AS window,
       CASE WHEN a.c = w.n AND a.sx <> 0 AND a.sy <> 0 THEN
            CASE WHEN m.ticker IN (SELECT ticker FROM instruments WHERE role = 'flagship') THEN 1.0
                 ELSE greatest(-1.0, least(1.0, a.cv / (a.sx * a.sy))) END END AS corr
FROM (SELECT DISTINCT ticker FROM usable) AS m
CROSS JOIN (VALUES (7), (30), (90), (365)) AS w(n)
LEFT JOIN a ON a.ticker = m.ticker AND a.n = w.n
