-- uses: normalize_request_times, chunk_manifest, valid_chunks, document_pairs
WITH judged AS (
    SELECT request_id,
           if(status = 'ok' AND series_name IS NULL, 'unknown_series', status) AS status
    FROM normalize_request_times
    JOIN load_requests USING (request_id)
    LEFT JOIN series_catalog USING (source_series_id)
), suppliers AS (
    SELECT min(request_id) AS supplier
    FROM chunk_manifest NATURAL JOIN normalize_request_times NATURAL JOIN document_pairs
    ANTI JOIN measurements
        USING (source_system, source_series_id, region, resolution, observation_timestamp_ms)
    WHERE observation_timestamp >= start_utc AND coalesce(observation_timestamp <= end_utc, true)
    GROUP BY source_system, source_series_id, region, resolution, observation_timestamp_ms
), counts AS (
    SELECT request_id, count(source_url) AS selected_chunk_count,
           count(is_processed) AS processed_chunk_count,
           (SELECT count(*) FROM suppliers WHERE supplier = request_id) AS measurement_row_count
    FROM judged NATURAL LEFT JOIN chunk_manifest NATURAL LEFT JOIN valid_chunks
    WHERE status = 'ok'
    GROUP BY request_id
)
SELECT * FROM judged LEFT JOIN counts USING (request_id)
