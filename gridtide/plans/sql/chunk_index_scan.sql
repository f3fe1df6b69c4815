WITH latest AS (
    SELECT DISTINCT index_id, source_system, source_series_id, region, resolution, body
    FROM chunk_indexes
    WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.timestamps') = 'ARRAY' END
    QUALIFY index_id = max(index_id)
        OVER (PARTITION BY source_system, source_series_id, region, resolution)
), entries AS (
    SELECT DISTINCT * EXCLUDE (body),
           unnest(json_extract_string(try_cast(body AS JSON), '$.timestamps[*]'))::BIGINT AS ms
    FROM latest
)
SELECT source_system, source_series_id, region, resolution, ms AS chunk_timestamp_ms,
       epoch_ms(ms) AS chunk_timestamp,
       lead(ms) OVER (PARTITION BY index_id ORDER BY ms) AS next_chunk_timestamp_ms, index_id
FROM entries
WHERE ms IS NOT NULL
