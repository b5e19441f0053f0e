-- Every on-chain measure as (asset, series, date, value), NULL values kept.
SELECT asset, series, date, value
FROM onchain_dense
UNPIVOT INCLUDE NULLS (value FOR series IN (PriceUSD, CapMrktCurUSD, CapRealUSD, SplyCur, SplyExpFut10yr, SplyActPct1yr, NVTAdj, NVTAdj90, NVTAdjFF, TxCnt, TxTfrValAdjUSD, TxTfrValMeanUSD, AdrActCnt, AdrBalUSD10Cnt, FeeMeanUSD, FeeMeanNtv, FeeTotUSD, RevUSD, RevAllTimeUSD, RevHashRateUSD, HashRate, DiffLast, IssContNtv, IssContPctAnn, VelCur1yr))
