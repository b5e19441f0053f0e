-- One miner row per (asset, time); rows sharing the key are copies.
SELECT DISTINCT ON (asset, time) asset, time, lagged_efficiency_j_gh, cm_efficiency_j_gh, block_reward
FROM miner_daily
