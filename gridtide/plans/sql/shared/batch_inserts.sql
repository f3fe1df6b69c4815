-- uses: document_pairs, select_overlapping_chunks
-- The rows that a load of the active series for the standard period adds.
SELECT *
FROM document_pairs
NATURAL JOIN select_overlapping_chunks
JOIN series_catalog USING (source_series_id)
ANTI JOIN measurements
    USING (source_system, source_series_id, region, resolution, observation_timestamp_ms)
WHERE is_active AND observation_timestamp BETWEEN '2021-12-31 23:00:00' AND '2025-12-31 22:00:00'
QUALIFY row_number() OVER (
    PARTITION BY source_system, source_series_id, region, resolution, observation_timestamp_ms
    ORDER BY fetch_id, pair_index) = 1
