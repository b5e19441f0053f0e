-- Greatest canonical height per asset, with its hash and time.
SELECT asset, max(height) AS tip_height, arg_max(block_hash, height) AS tip_hash, arg_max(block_time, height) AS tip_time
FROM canonical_chain
GROUP BY asset
