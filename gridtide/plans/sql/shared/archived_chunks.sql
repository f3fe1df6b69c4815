-- uses: raw_import_records
-- Each offered chunk after archiving, without the ids that the store gives new ones.
WITH offered AS (
    FROM raw_import_records
    QUALIFY fetch_id = min(fetch_id)
        OVER (PARTITION BY source_system, source_series_id, region, resolution, chunk_timestamp_ms)
), kept AS (
    SELECT * REPLACE (epoch_ms(chunk_timestamp_ms) AS chunk_timestamp,
                      make_timestamp(epoch_us(fetched_at)) AS fetched_at)
    FROM raw_imports
    SEMI JOIN offered
        USING (source_system, source_series_id, region, resolution, chunk_timestamp_ms)
    QUALIFY id = min(id)
        OVER (PARTITION BY source_system, source_series_id, region, resolution, chunk_timestamp_ms)
    UNION ALL BY NAME
    FROM offered
    ANTI JOIN raw_imports
        USING (source_system, source_series_id, region, resolution, chunk_timestamp_ms)
)
SELECT source_system, source_series_id, region, resolution, chunk_timestamp_ms,
       id IS NULL AS was_inserted, series_name, unit, chunk_timestamp, fetched_at, source_url,
       length(raw_payload) AS payload_length
FROM kept
