-- Each asset's canonical chain: the tip (greatest height, earliest seen, smallest hash) and its ancestors.
SELECT * FROM (
    WITH RECURSIVE uniq AS (
        SELECT DISTINCT ON (asset, block_hash) * FROM blocks
    ),
    tips AS (
        SELECT asset, block_hash FROM uniq
        QUALIFY row_number() OVER (PARTITION BY asset ORDER BY height DESC, seen_at, block_hash) = 1
    ),
    walk AS (
        SELECT u.asset, u.block_hash, u.prev_hash FROM uniq AS u JOIN tips USING (asset, block_hash)
        UNION ALL
        SELECT p.asset, p.block_hash, p.prev_hash
        FROM walk AS c JOIN uniq AS p ON p.asset = c.asset AND p.block_hash = c.prev_hash
    )
    SELECT u.asset, u.height, u.block_hash, u.prev_hash, u.timestamp,
           make_timestamp(u.timestamp * 1000000) AS block_time, u.difficulty, u.tx_count
    FROM uniq AS u JOIN walk AS w ON w.asset = u.asset AND w.block_hash = u.block_hash
)
