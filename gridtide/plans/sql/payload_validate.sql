-- uses: checked_documents, valid_chunks
SELECT fetch_id, source_system, source_series_id, region, resolution, chunk_timestamp_ms, reason,
       is_processed IS NOT NULL AS has_valid_fetch
FROM checked_documents NATURAL LEFT JOIN valid_chunks
WHERE reason IS NOT NULL
