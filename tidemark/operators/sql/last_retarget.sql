-- The last retarget block at or below each asset's tip, its time moved back 600 seconds.
WITH t AS (
    SELECT asset, 800352 + CAST(floor((max(height) - 800352) / 2016.0) AS BIGINT) * 2016 AS height
    FROM canonical_chain GROUP BY asset
)
SELECT c.asset, c.height, c.timestamp - 600 AS retarget_ts, make_timestamp((c.timestamp - 600) * 1000000) AS retarget_time,
       c.difficulty
FROM t JOIN canonical_chain AS c USING (asset, height)
