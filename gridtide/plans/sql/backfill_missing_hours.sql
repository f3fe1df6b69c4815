-- uses: backfill_manifest, document_pairs
WITH holes AS (
    SELECT DISTINCT * EXCLUDE (series_name) FROM missing_hourly_measurements
), offers AS (
    SELECT source_system, source_series_id, region, resolution, observation_timestamp,
           min(fetch_id) AS fetch_id, first(value ORDER BY fetch_id, pair_index) AS value
    FROM document_pairs NATURAL JOIN backfill_manifest
    SEMI JOIN series_catalog USING (source_series_id)
    GROUP BY ALL
), needed AS (
    SELECT source_system, source_series_id, region, resolution, count(*) AS chunks
    FROM backfill_manifest
    GROUP BY ALL
)
SELECT source_system, source_series_id, region, resolution, count(*) AS missing_before,
       coalesce(max(chunks), 0) AS needed_chunks, count(fetch_id) AS inserted_hours,
       count(*) - count(fetch_id) AS missing_after, sum(value)::DECIMAL(28, 6) AS inserted_value_sum
FROM holes NATURAL LEFT JOIN offers NATURAL LEFT JOIN needed
GROUP BY ALL
