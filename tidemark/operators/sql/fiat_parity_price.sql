-- Coin price matching each of eleven base money supplies, per asset and day.
SELECT d.asset, d.date, f.country, f.trillions * 1e12 AS fiat_cap, f.trillions * 1e12 / NULLIF(d.SplyCur, 0) AS parity_price
FROM onchain_dense AS d
CROSS JOIN (VALUES ('United States', 5.41), ('China', 4.81), ('Eurozone', 6.16), ('Japan', 4.50),
                   ('United Kingdom', 1.16), ('Switzerland', 0.71), ('India', 0.50), ('Australia', 0.36),
                   ('Russia', 0.35), ('Hong Kong', 0.25), ('Global Fiat Supply', 26.77)) AS f(country, trillions)
