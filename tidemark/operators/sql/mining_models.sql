-- Mining electricity use, production cost, marginal-cost price and energy value.
WITH r AS (
    SELECT o.asset, o.time AS date, o.HashRate, o.IssContNtv, o.DiffLast, o.IssContPctAnn, o.PriceUSD,
           m.lagged_efficiency_j_gh AS eff, m.cm_efficiency_j_gh AS cm_eff, m.block_reward
    FROM onchain_latest AS o
    LEFT JOIN miner_clean AS m ON m.asset = o.asset AND m.time = o.time
),
c AS (
    SELECT *,
           HashRate * eff * 1000.0 * 86400.0 / 3.6e6 AS kwh,
           0.05 * 24.0 * eff * (HashRate / 1e12) AS cost,
           (24 * pow(2, 32) / 3600) * block_reward * (HashRate / 1e12) / NULLIF(DiffLast, 0) AS coins,
           HashRate * eff * 1000.0 / NULLIF(IssContPctAnn / 100.0 / 31557600.0, 0) * 2e-15 AS energy_value,
           HashRate * cm_eff * 1000.0 / NULLIF(IssContPctAnn / 100.0 / 31557600.0, 0) * 2e-15 AS energy_value_cm
    FROM r
)
SELECT asset, date, kwh,
       kwh * 0.05 * 1.1 / NULLIF(IssContNtv, 0) / 0.6 AS production_cost,
       kwh * 0.05 * 1.1 / NULLIF(IssContNtv, 0) / 0.6 * 0.6 AS electricity_cost,
       cost / NULLIF(coins, 0) AS hayes_price,
       energy_value, energy_value_cm,
       PriceUSD / NULLIF(energy_value, 0) AS energy_value_multiple
FROM c
