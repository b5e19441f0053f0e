-- Each stock's cap over the flagship's supply per day, forward-filled per ticker.
WITH j AS (
    SELECT m.ticker, m.date, m.market_cap / NULLIF(d.SplyCur, 0) AS raw
    FROM market_cap_rows AS m JOIN onchain_dense AS d ON d.date = m.date AND d.asset = 'kro'
)
SELECT ticker, date,
       last_value(raw IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS parity_price
FROM j
