-- MVRV, realized price and net unrealized profit per asset and day.
SELECT asset, date,
       CapMrktCurUSD / NULLIF(CapRealUSD, 0) AS mvrv,
       CapRealUSD / NULLIF(SplyCur, 0) AS realised_price,
       (CapMrktCurUSD - CapRealUSD) / NULLIF(CapMrktCurUSD, 0) AS nupl
FROM onchain_dense
