-- uses: checked_documents
SELECT DISTINCT source_system, source_series_id, region, resolution, chunk_timestamp_ms,
       true AS is_processed
FROM checked_documents
WHERE reason IS NULL
