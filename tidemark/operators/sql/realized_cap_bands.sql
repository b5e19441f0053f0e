-- Price bands at 3, 5 and 7 times realized cap per coin.
SELECT asset, date,
       3 * CapRealUSD / NULLIF(SplyCur, 0) AS band_3,
       5 * CapRealUSD / NULLIF(SplyCur, 0) AS band_5,
       7 * CapRealUSD / NULLIF(SplyCur, 0) AS band_7
FROM onchain_dense
