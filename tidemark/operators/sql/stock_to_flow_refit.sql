-- Least-squares fit of ln(market cap) on ln(stock-to-flow) per asset, with the implied price at the last sample date.
WITH f AS (
    SELECT asset, date,
           last_value(SplyCur IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS supply
    FROM onchain_dense
    WINDOW w AS (PARTITION BY asset ORDER BY date)
),
g AS (
    SELECT *, supply / NULLIF(12 * (supply - lag(supply, 31) OVER (PARTITION BY asset ORDER BY date)), 0) AS sf FROM f
),
s AS (
    SELECT g.asset, g.date, g.sf, g.supply, ln(g.sf) AS x, ln(o.CapMrktCurUSD) AS y
    FROM g JOIN onchain_latest AS o ON o.asset = g.asset AND o.time = g.date
    WHERE g.sf > 0 AND o.CapMrktCurUSD > 0
),
fit AS (
    SELECT asset, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope, regr_r2(y, x) AS r2,
           count(*) AS n, arg_max(sf, date) AS last_sf, arg_max(supply, date) AS last_supply
    FROM s GROUP BY asset
)
SELECT asset, intercept, slope, r2, n, exp(intercept) * pow(last_sf, slope) / NULLIF(last_supply, 0) AS implied_price
FROM fit WHERE n >= 100
