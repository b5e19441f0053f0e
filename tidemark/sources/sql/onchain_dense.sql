-- On-chain rows on each asset's gap-free calendar; missing days carry NULL measures.
SELECT
    c.asset,
    c.date,
    o.PriceUSD,
    o.CapMrktCurUSD,
    o.CapRealUSD,
    o.SplyCur,
    o.SplyExpFut10yr,
    o.SplyActPct1yr,
    o.NVTAdj,
    o.NVTAdj90,
    o.NVTAdjFF,
    o.TxCnt,
    o.TxTfrValAdjUSD,
    o.TxTfrValMeanUSD,
    o.AdrActCnt,
    o.AdrBalUSD10Cnt,
    o.FeeMeanUSD,
    o.FeeMeanNtv,
    o.FeeTotUSD,
    o.RevUSD,
    o.RevAllTimeUSD,
    o.RevHashRateUSD,
    o.HashRate,
    o.DiffLast,
    o.IssContNtv,
    o.IssContPctAnn,
    o.VelCur1yr
FROM (
    SELECT asset, CAST(unnest(generate_series(min(time), max(time), INTERVAL 1 DAY)) AS DATE) AS date
    FROM onchain_latest
    GROUP BY asset
) AS c
LEFT JOIN onchain_latest AS o ON o.asset = c.asset AND o.time = c.date
