-- Buy and sell targets of five valuation models per asset, inputs forward-filled to the report date.
WITH p AS (
    SELECT d.asset, d.date, d.PriceUSD, d.RevAllTimeUSD, d.SplyCur, t.ma_200, n.nvt_price,
           d.CapRealUSD / NULLIF(d.SplyCur, 0) AS realised_price, s.model_ma365
    FROM onchain_dense AS d
    JOIN trend_rows AS t USING (asset, date)
    JOIN nvt_rows AS n USING (asset, date)
    JOIN s2f_rows AS s USING (asset, date)
    WHERE d.date <= DATE '2024-12-31'
),
covered AS (
    SELECT asset FROM onchain_dense GROUP BY asset
    HAVING min(date) <= DATE '2024-12-31' AND max(date) >= DATE '2024-12-31'
),
v AS (
    SELECT asset,
           arg_max(PriceUSD, date) FILTER (WHERE PriceUSD IS NOT NULL) AS price,
           arg_max(RevAllTimeUSD, date) FILTER (WHERE RevAllTimeUSD IS NOT NULL) AS rev,
           arg_max(SplyCur, date) FILTER (WHERE SplyCur IS NOT NULL) AS supply,
           arg_max(ma_200, date) FILTER (WHERE ma_200 IS NOT NULL) AS ma_200,
           arg_max(nvt_price, date) FILTER (WHERE nvt_price IS NOT NULL) AS nvt_price,
           arg_max(realised_price, date) FILTER (WHERE realised_price IS NOT NULL) AS realised_price,
           arg_max(model_ma365, date) FILTER (WHERE model_ma365 IS NOT NULL) AS model_ma365
    FROM p WHERE asset IN (SELECT asset FROM covered)
    GROUP BY asset
),
b AS (
    SELECT asset, m.model, price,
           CASE m.model WHEN 'ma200' THEN ma_200 WHEN 'mvrv' THEN realised_price WHEN 'nvt' THEN nvt_price
                        WHEN 'thermocap' THEN rev / NULLIF(supply, 0) ELSE model_ma365 END AS base_price,
           m.buy, m.sell
    FROM v CROSS JOIN (VALUES ('ma200', 0.6969, 2.1659), ('mvrv', 0.884, 3.183), ('nvt', 0.54, 2.08),
                              ('thermocap', 5.0, 25.422), ('stock_to_flow', 0.29, 3.1)) AS m(model, buy, sell)
)
SELECT asset, model, base_price, buy * base_price AS buy_target, sell * base_price AS sell_target, price,
       (buy * base_price - price) / NULLIF(price, 0) AS gap_to_buy,
       (base_price - price) / NULLIF(price, 0) AS gap_to_model,
       (sell * base_price - price) / NULLIF(price, 0) AS gap_to_sell
FROM b
