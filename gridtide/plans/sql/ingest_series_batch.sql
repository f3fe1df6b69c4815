-- uses: select_overlapping_chunks, valid_chunks, batch_inserts
WITH endpoints AS (
    SELECT DISTINCT source_system, source_series_id, region, resolution, series_name
    FROM chunk_indexes JOIN series_catalog USING (source_series_id)
    WHERE is_active
), inserted AS (
    SELECT source_system, source_series_id, region, resolution, count(*) AS new_rows
    FROM batch_inserts
    GROUP BY ALL
)
SELECT endpoints.*, count(chunk_timestamp_ms) AS selected_chunk_count,
       count(is_processed) AS processed_chunk_count,
       coalesce(max(new_rows), 0) AS measurement_row_count
FROM endpoints
NATURAL LEFT JOIN select_overlapping_chunks
NATURAL LEFT JOIN valid_chunks
NATURAL LEFT JOIN inserted
GROUP BY ALL
