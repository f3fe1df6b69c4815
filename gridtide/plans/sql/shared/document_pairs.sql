-- uses: checked_documents
WITH entries AS (
    SELECT * EXCLUDE (pairs), unnest(pairs) AS pair,
           (generate_subscripts(pairs, 1) - 1)::INT AS pair_index
    FROM (
        SELECT fetch_id, source_system, source_series_id, region, resolution, chunk_timestamp_ms,
               json_extract(try_cast(body AS JSON), '$.series[*]') AS pairs
        FROM checked_documents
        WHERE reason IS NULL
    )
)
SELECT * EXCLUDE (pair), try_cast(pair ->> 0 AS BIGINT) AS observation_timestamp_ms,
       epoch_ms(observation_timestamp_ms) AS observation_timestamp,
       try_cast(pair ->> 1 AS DECIMAL(18, 6)) AS value
FROM entries
WHERE observation_timestamp_ms IS NOT NULL
