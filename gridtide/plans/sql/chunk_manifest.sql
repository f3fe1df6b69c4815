-- uses: normalize_request_times, chunk_index_scan
SELECT request_id, source_system, source_series_id, region, resolution, chunk_timestamp_ms,
       format('https://feeds.example/{0}/{1}/{2}/{1}_{2}_{3}_{4}.json',
              source_system, source_series_id, region, resolution, chunk_timestamp_ms) AS source_url
FROM load_requests
JOIN normalize_request_times USING (request_id)
JOIN chunk_index_scan USING (source_system, source_series_id, region, resolution)
WHERE status = 'ok'
  AND coalesce(next_chunk_timestamp_ms > epoch_ms(start_utc), true)
  AND coalesce(chunk_timestamp <= end_utc, true)
