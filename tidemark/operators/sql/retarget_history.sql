-- Every retarget block with the change from the previous one and the epoch length.
SELECT l.asset, l.height, l.block_time, l.difficulty, p.difficulty AS prev_difficulty,
       100 * (l.difficulty - p.difficulty) / NULLIF(p.difficulty, 0) AS change_pct,
       l.timestamp - p.timestamp AS epoch_seconds
FROM canonical_chain AS l
LEFT JOIN canonical_chain AS p ON p.asset = l.asset AND p.height = l.height - 2016
WHERE l.height % 2016 = 0
