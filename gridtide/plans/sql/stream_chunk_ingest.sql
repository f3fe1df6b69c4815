-- uses: extract_measurements
SELECT source_system, source_series_id, series_name, region, resolution, unit,
       observation_timestamp_ms, value, fetch_id
FROM extract_measurements
WHERE source_series_id IN (SELECT source_series_id FROM series_catalog WHERE is_active)
QUALIFY row_number() OVER (
    PARTITION BY source_system, source_series_id, region, resolution, observation_timestamp_ms
    ORDER BY fetch_id, pair_index) = 1
