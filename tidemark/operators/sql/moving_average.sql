-- Full-window trailing means of price (7 to 1400 rows) and nine activity series (7, 30, 365 rows).
WITH spec AS (
    SELECT * FROM (VALUES ('PriceUSD', 7), ('PriceUSD', 50), ('PriceUSD', 100), ('PriceUSD', 200), ('PriceUSD', 1400))
        AS t(series, window_)
    UNION ALL
    SELECT s.series, w.window_
    FROM (VALUES ('HashRate'), ('AdrActCnt'), ('TxCnt'), ('TxTfrValAdjUSD'), ('TxTfrValMeanUSD'),
                 ('FeeMeanUSD'), ('FeeMeanNtv'), ('IssContNtv'), ('RevUSD')) AS s(series)
    CROSS JOIN (VALUES (7), (30), (365)) AS w(window_)
),
numbered AS (
    SELECT asset, series, date, value,
           row_number() OVER (PARTITION BY asset, series ORDER BY date) AS rn,
           sum(value) OVER (PARTITION BY asset, series ORDER BY date) AS cs,
           count(value) OVER (PARTITION BY asset, series ORDER BY date) AS cc
    FROM onchain_long
    WHERE series IN (SELECT series FROM spec)
)
SELECT a.asset, a.series, CAST(s.window_ AS INTEGER) AS window, a.date,
       (SELECT CASE WHEN count(x.value) = s.window_ THEN avg(x.value) END
        FROM numbered AS x
        WHERE x.asset = a.asset AND x.series = a.series AND x.rn BETWEEN a.rn - s.window_ + 1 AND a.rn) AS ma
FROM numbered AS a
JOIN spec AS s ON s.series = a.series
