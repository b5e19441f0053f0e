-- Full-window means of price over 7 to 1400 rows and the price over its 200-row mean.
WITH m AS (
    SELECT asset, date, PriceUSD,
           CASE WHEN count(PriceUSD) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
                THEN avg(PriceUSD) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS ma_7,
           CASE WHEN count(PriceUSD) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50
                THEN avg(PriceUSD) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS ma_50,
           CASE WHEN count(PriceUSD) OVER (w ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) = 100
                THEN avg(PriceUSD) OVER (w ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) END AS ma_100,
           CASE WHEN count(PriceUSD) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) = 200
                THEN avg(PriceUSD) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS ma_200,
           CASE WHEN count(PriceUSD) OVER (w ROWS BETWEEN 1399 PRECEDING AND CURRENT ROW) = 1400
                THEN avg(PriceUSD) OVER (w ROWS BETWEEN 1399 PRECEDING AND CURRENT ROW) END AS ma_1400
    FROM onchain_dense
    WINDOW w AS (PARTITION BY asset ORDER BY date)
)
SELECT asset, date, ma_7, ma_50, ma_100, ma_200, ma_1400, PriceUSD / NULLIF(ma_200, 0) AS ma200_multiple FROM m
