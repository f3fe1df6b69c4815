-- uses: document_pairs
SELECT fetch_id, pair_index, source_system, source_series_id, series_name, region, resolution, unit,
       observation_timestamp_ms, observation_timestamp, value
FROM document_pairs JOIN series_catalog USING (source_series_id)
