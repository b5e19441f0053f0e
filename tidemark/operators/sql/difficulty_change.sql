-- The last retarget against the canonical block one period earlier, in percent.
WITH t AS (
    SELECT asset, 800352 + CAST(floor((max(height) - 800352) / 2016.0) AS BIGINT) * 2016 AS height
    FROM canonical_chain GROUP BY asset
)
SELECT l.asset, l.height, l.timestamp - 600 AS retarget_ts, l.difficulty,
       p.height AS prev_height, p.timestamp AS prev_ts, p.difficulty AS prev_difficulty,
       100 * (l.difficulty - p.difficulty) / NULLIF(p.difficulty, 0) AS change_pct
FROM t
JOIN canonical_chain AS l USING (asset, height)
LEFT JOIN canonical_chain AS p ON p.asset = l.asset AND p.height = l.height - 2016
