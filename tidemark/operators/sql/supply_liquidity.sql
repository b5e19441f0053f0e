-- Share of supply held over a year and the illiquid and liquid supply.
SELECT asset, date,
       100 - SplyActPct1yr AS held_pct,
       (100 - SplyActPct1yr) / 100 * SplyCur AS illiquid_supply,
       SplyCur - (100 - SplyActPct1yr) / 100 * SplyCur AS liquid_supply
FROM onchain_dense
