-- The network summary at the end of every completed difficulty period.
WITH periods AS (
    SELECT l.asset, l.height AS retarget_height, l.difficulty,
           DATE '1970-01-01' + CAST(floor((l.timestamp - 600) / 86400) AS INTEGER) AS report_date,
           100 * (l.difficulty - p.difficulty) / NULLIF(p.difficulty, 0) AS difficulty_change_pct
    FROM canonical_chain AS l
    JOIN canonical_chain AS p ON p.asset = l.asset AND p.height = l.height - 2016
    WHERE l.height % 2016 = 0
),
daily AS (
    SELECT asset, date, SplyCur, PriceUSD, CapMrktCurUSD,
           CASE WHEN count(HashRate) OVER w = 7 THEN avg(HashRate) OVER w END AS mean7
    FROM onchain_dense
    WINDOW w AS (PARTITION BY asset ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
known AS (
    SELECT e.asset, e.retarget_height,
           arg_max(d.SplyCur, d.date) FILTER (WHERE d.SplyCur IS NOT NULL) AS supply,
           arg_max(d.mean7, d.date) FILTER (WHERE d.mean7 IS NOT NULL) AS hashrate_7d,
           arg_max(d.PriceUSD, d.date) FILTER (WHERE d.PriceUSD IS NOT NULL) AS price,
           arg_max(d.CapMrktCurUSD, d.date) FILTER (WHERE d.CapMrktCurUSD IS NOT NULL) AS market_cap
    FROM periods AS e LEFT JOIN daily AS d ON d.asset = e.asset AND d.date <= e.report_date
    GROUP BY e.asset, e.retarget_height
)
SELECT e.asset, e.retarget_height, e.report_date, k.supply, k.hashrate_7d, e.difficulty, e.difficulty_change_pct,
       k.price, k.market_cap, 1e8 / NULLIF(k.price, 0) AS sats_per_dollar, h.change_pct AS epoch_price_change_pct
FROM periods AS e
JOIN known AS k USING (asset, retarget_height)
LEFT JOIN epoch_history AS h ON h.asset = e.asset AND h.height = e.retarget_height AND h.series = 'PriceUSD'
