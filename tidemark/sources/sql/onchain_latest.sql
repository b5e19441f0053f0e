-- Current on-chain row per (asset, time): the delivery with the greatest loaded_at, NaN as NULL.
SELECT
    asset,
    time,
    CASE WHEN isnan(PriceUSD) THEN NULL ELSE PriceUSD END AS PriceUSD,
    CASE WHEN isnan(CapMrktCurUSD) THEN NULL ELSE CapMrktCurUSD END AS CapMrktCurUSD,
    CASE WHEN isnan(CapRealUSD) THEN NULL ELSE CapRealUSD END AS CapRealUSD,
    CASE WHEN isnan(SplyCur) THEN NULL ELSE SplyCur END AS SplyCur,
    CASE WHEN isnan(SplyExpFut10yr) THEN NULL ELSE SplyExpFut10yr END AS SplyExpFut10yr,
    CASE WHEN isnan(SplyActPct1yr) THEN NULL ELSE SplyActPct1yr END AS SplyActPct1yr,
    CASE WHEN isnan(NVTAdj) THEN NULL ELSE NVTAdj END AS NVTAdj,
    CASE WHEN isnan(NVTAdj90) THEN NULL ELSE NVTAdj90 END AS NVTAdj90,
    CASE WHEN isnan(NVTAdjFF) THEN NULL ELSE NVTAdjFF END AS NVTAdjFF,
    CASE WHEN isnan(TxCnt) THEN NULL ELSE TxCnt END AS TxCnt,
    CASE WHEN isnan(TxTfrValAdjUSD) THEN NULL ELSE TxTfrValAdjUSD END AS TxTfrValAdjUSD,
    CASE WHEN isnan(TxTfrValMeanUSD) THEN NULL ELSE TxTfrValMeanUSD END AS TxTfrValMeanUSD,
    CASE WHEN isnan(AdrActCnt) THEN NULL ELSE AdrActCnt END AS AdrActCnt,
    CASE WHEN isnan(AdrBalUSD10Cnt) THEN NULL ELSE AdrBalUSD10Cnt END AS AdrBalUSD10Cnt,
    CASE WHEN isnan(FeeMeanUSD) THEN NULL ELSE FeeMeanUSD END AS FeeMeanUSD,
    CASE WHEN isnan(FeeMeanNtv) THEN NULL ELSE FeeMeanNtv END AS FeeMeanNtv,
    CASE WHEN isnan(FeeTotUSD) THEN NULL ELSE FeeTotUSD END AS FeeTotUSD,
    CASE WHEN isnan(RevUSD) THEN NULL ELSE RevUSD END AS RevUSD,
    CASE WHEN isnan(RevAllTimeUSD) THEN NULL ELSE RevAllTimeUSD END AS RevAllTimeUSD,
    CASE WHEN isnan(RevHashRateUSD) THEN NULL ELSE RevHashRateUSD END AS RevHashRateUSD,
    CASE WHEN isnan(HashRate) THEN NULL ELSE HashRate END AS HashRate,
    CASE WHEN isnan(DiffLast) THEN NULL ELSE DiffLast END AS DiffLast,
    CASE WHEN isnan(IssContNtv) THEN NULL ELSE IssContNtv END AS IssContNtv,
    CASE WHEN isnan(IssContPctAnn) THEN NULL ELSE IssContPctAnn END AS IssContPctAnn,
    CASE WHEN isnan(VelCur1yr) THEN NULL ELSE VelCur1yr END AS VelCur1yr,
    loaded_at
FROM (SELECT DISTINCT * FROM onchain_daily)
QUALIFY row_number() OVER (PARTITION BY asset, time ORDER BY loaded_at DESC) = 1
