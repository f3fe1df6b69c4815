-- uses: chunk_index_scan, valid_chunks, document_pairs
WITH endpoints AS (
    SELECT DISTINCT source_system, source_series_id, region, resolution, series_name
    FROM chunk_indexes JOIN series_catalog USING (source_series_id)
    WHERE series_name = 'day_ahead_price'
), selected AS (
    SELECT * FROM chunk_index_scan
    WHERE coalesce(epoch_ms(next_chunk_timestamp_ms) > TIMESTAMP '2021-12-31 23:00:00', true)
), unseen AS (
    SELECT * FROM document_pairs
    ANTI JOIN measurements
        USING (source_system, source_series_id, region, resolution, observation_timestamp_ms)
    WHERE observation_timestamp >= '2021-12-31 23:00:00'
)
SELECT endpoints.*, count(DISTINCT chunk_timestamp_ms) AS selected_chunk_count,
       count(DISTINCT chunk_timestamp_ms) FILTER (is_processed) AS processed_chunk_count,
       count(DISTINCT observation_timestamp_ms) AS measurement_row_count
FROM endpoints NATURAL LEFT JOIN selected NATURAL LEFT JOIN valid_chunks NATURAL LEFT JOIN unseen
GROUP BY ALL
