-- uses: chunk_index_scan
WITH fetches AS (
    SELECT source_system, source_series_id, region, resolution, index_id,
           coalesce(json_type(try_cast(body AS JSON), '$.timestamps') = 'ARRAY', false) AS readable
    FROM chunk_indexes
), unlisted AS (
    SELECT source_system, source_series_id, region, resolution, chunk_timestamp_ms
    FROM (FROM chunk_documents UNION ALL BY NAME FROM raw_imports)
    ANTI JOIN chunk_index_scan
        USING (source_system, source_series_id, region, resolution, chunk_timestamp_ms)
)
SELECT source_system, source_series_id, region, resolution,
       count(DISTINCT index_id) AS index_fetches,
       count(DISTINCT index_id) FILTER (NOT readable) AS unreadable_fetches,
       max(index_id) FILTER (readable) AS used_index_id,
       count(DISTINCT chunk_timestamp_ms) AS unlisted_chunks,
       CASE WHEN index_fetches = 0 THEN 'no_index'
            WHEN used_index_id IS NULL THEN 'unreadable'
            WHEN used_index_id < max(index_id) THEN 'latest_unreadable'
            WHEN unlisted_chunks > 0 THEN 'incomplete' ELSE 'ok' END AS status
FROM (FROM fetches UNION ALL BY NAME FROM unlisted)
GROUP BY source_system, source_series_id, region, resolution
