-- End of each asset's running difficulty period at the present pace, and the change to expect then.
WITH tip AS (
    SELECT asset, max(height) AS height, arg_max(timestamp, height) AS ts FROM canonical_chain GROUP BY asset
),
v AS (
    SELECT t.asset, t.ts, l.height + 2016 AS next_height, l.height + 2016 - t.height AS blocks_left,
           (l.timestamp - p.timestamp) / 2016 * l.difficulty / NULLIF(p.difficulty, 0) AS target_seconds,
           CASE WHEN t.height > l.height AND t.ts > l.timestamp
                THEN (t.ts - l.timestamp) / (t.height - l.height) END AS pace_seconds
    FROM tip AS t
    JOIN canonical_chain AS l ON l.asset = t.asset AND l.height = t.height - t.height % 2016
    JOIN canonical_chain AS p ON p.asset = l.asset AND p.height = l.height - 2016
)
SELECT asset, next_height, blocks_left, target_seconds, pace_seconds,
       ts + blocks_left * pace_seconds AS expected_ts,
       100 * (target_seconds / pace_seconds - 1) AS expected_change_pct
FROM v
