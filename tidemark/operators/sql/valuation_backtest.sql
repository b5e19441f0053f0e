-- Later returns after days in each valuation model's buy, hold and sell zone.
WITH p AS (
    SELECT d.asset, d.date, d.PriceUSD AS price, d.RevAllTimeUSD / NULLIF(d.SplyCur, 0) AS thermocap, t.ma_200,
           n.nvt_price, d.CapRealUSD / NULLIF(d.SplyCur, 0) AS realised_price, s.model_ma365
    FROM onchain_dense AS d
    JOIN trend_rows AS t USING (asset, date)
    JOIN nvt_rows AS n USING (asset, date)
    JOIN s2f_rows AS s USING (asset, date)
),
b AS (
    SELECT p.asset, m.model, h.days AS horizon_days, p.price, later.PriceUSD / p.price - 1 AS moved, m.buy, m.sell,
           CASE m.model WHEN 'ma200' THEN ma_200 WHEN 'mvrv' THEN realised_price WHEN 'nvt' THEN nvt_price
                        WHEN 'thermocap' THEN thermocap ELSE model_ma365 END AS base
    FROM p
    CROSS JOIN (VALUES ('ma200', 0.6969, 2.1659), ('mvrv', 0.884, 3.183), ('nvt', 0.54, 2.08),
                       ('thermocap', 5.0, 25.422), ('stock_to_flow', 0.29, 3.1)) AS m(model, buy, sell)
    CROSS JOIN (VALUES (90), (365)) AS h(days)
    JOIN onchain_dense AS later ON later.asset = p.asset AND later.date = p.date + h.days
    WHERE p.price <> 0 AND later.PriceUSD IS NOT NULL
)
SELECT asset, model, CASE WHEN price <= buy * base THEN 'buy' WHEN price >= sell * base THEN 'sell' ELSE 'hold' END AS zone,
       horizon_days, count(*) AS days, avg(moved) AS mean_return, avg(CASE WHEN moved > 0 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM b WHERE base IS NOT NULL
GROUP BY ALL
