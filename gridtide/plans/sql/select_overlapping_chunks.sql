-- uses: chunk_index_scan
SELECT source_system, source_series_id, region, resolution, chunk_timestamp_ms
FROM chunk_index_scan
WHERE chunk_timestamp <= TIMESTAMP '2025-12-31 22:00:00'
  AND coalesce(epoch_ms(next_chunk_timestamp_ms) > TIMESTAMP '2021-12-31 23:00:00', true)
