-- NVT fair price from full-window medians of NVTAdj (730 rows) and NVTAdj90 (365 rows).
WITH m AS (
    SELECT asset, date, PriceUSD, TxTfrValAdjUSD, SplyCur,
           CASE WHEN count(NVTAdj) OVER (w ROWS BETWEEN 729 PRECEDING AND CURRENT ROW) = 730
                THEN median(NVTAdj) OVER (w ROWS BETWEEN 729 PRECEDING AND CURRENT ROW) END AS m730,
           CASE WHEN count(NVTAdj90) OVER (w ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) = 365
                THEN median(NVTAdj90) OVER (w ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) END AS m365
    FROM onchain_dense
    WINDOW w AS (PARTITION BY asset ORDER BY date)
)
SELECT asset, date,
       m730 * TxTfrValAdjUSD / NULLIF(SplyCur, 0) AS nvt_price,
       m365 * TxTfrValAdjUSD / NULLIF(SplyCur, 0) AS nvt_price_adj,
       PriceUSD / NULLIF(m730 * TxTfrValAdjUSD / NULLIF(SplyCur, 0), 0) AS nvt_price_multiple
FROM m
