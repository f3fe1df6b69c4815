-- uses: missing_hourly_measurements, chunk_index_scan
WITH chunks AS (
    SELECT g.source_system, g.source_series_id, g.region, g.resolution, c.chunk_timestamp_ms,
           count(DISTINCT g.observation_timestamp) AS missing_hours,
           min(g.observation_timestamp) AS first_missing,
           max(g.observation_timestamp) AS last_missing
    FROM missing_hourly_measurements g
    ASOF JOIN chunk_index_scan c
        ON g.source_system = c.source_system AND g.source_series_id = c.source_series_id
        AND g.region = c.region AND g.resolution = c.resolution
        AND g.observation_timestamp >= c.chunk_timestamp
    GROUP BY ALL
)
SELECT chunks.*, count(id) > 0 AS is_archived
FROM chunks NATURAL LEFT JOIN raw_imports
GROUP BY ALL
