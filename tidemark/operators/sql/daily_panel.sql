-- On-chain rows with the same day's miner inputs and market mood.
SELECT o.* EXCLUDE (time, loaded_at), o.time AS date,
       m.lagged_efficiency_j_gh, m.cm_efficiency_j_gh, m.block_reward,
       s.value AS sentiment_value, s.classification AS sentiment_class
FROM onchain_latest AS o
LEFT JOIN miner_clean AS m ON m.asset = o.asset AND m.time = o.time
LEFT JOIN sentiment_daily AS s ON s.date = o.time
