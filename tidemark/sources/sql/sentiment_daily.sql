-- Daily market-mood index from good responses; the latest fetch (then greatest response id) wins.
WITH good AS (
    SELECT response_id, fetched_at, CAST(body AS JSON) AS doc
    FROM sentiment_responses
    WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
      AND json_type(CAST(body AS JSON), '$.data') = 'ARRAY'
),
recs AS (
    SELECT response_id, fetched_at, unnest(from_json(json_extract(doc, '$.data'), '["JSON"]')) AS rec
    FROM good
),
parsed AS (
    SELECT
        response_id,
        fetched_at,
        TRY_CAST(trim(json_extract_string(rec, '$.timestamp')) AS DOUBLE) AS ts,
        TRY_CAST(trim(json_extract_string(rec, '$.value')) AS DOUBLE) AS v,
        lower(trim(json_extract_string(rec, '$.value_classification'))) AS cls
    FROM recs
)
SELECT
    CAST(to_timestamp(floor(ts / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS date,
    CAST(trunc(v) AS INTEGER) AS value,
    list_aggregate(list_transform(string_split(cls, ' '), lambda w: upper(w[1]) || w[2:]), 'string_agg', ' ') AS classification,
    response_id
FROM parsed
WHERE ts IS NOT NULL AND v IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY CAST(to_timestamp(floor(ts / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE)
    ORDER BY fetched_at DESC, response_id DESC, value DESC, classification DESC
) = 1
