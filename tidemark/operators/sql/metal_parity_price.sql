-- Coin price at which each asset's expected future supply would match each metal category's value.
WITH fut AS (
    SELECT asset, arg_max(SplyExpFut10yr, date) AS future
    FROM onchain_dense WHERE SplyExpFut10yr IS NOT NULL GROUP BY asset
)
SELECT f.asset, c.category, c.market_cap, c.market_cap / f.future AS parity_price
FROM fut AS f CROSS JOIN metal_caps_last AS c
WHERE f.future <> 0
