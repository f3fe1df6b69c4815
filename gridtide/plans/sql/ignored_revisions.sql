-- uses: document_pairs
WITH latest AS (
    SELECT source_system, source_series_id, region, resolution, observation_timestamp_ms,
           value AS latest_value, fetch_id
    FROM document_pairs
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_system, source_series_id, region, resolution, observation_timestamp_ms
        ORDER BY fetch_id DESC, pair_index DESC) = 1
)
SELECT latest.*, value AS stored_value, if(value IS NULL, 'filled', 'changed') AS revision
FROM latest NATURAL JOIN measurements
WHERE value IS DISTINCT FROM latest_value
