WITH withdrawn AS (
    SELECT id FROM raw_imports WHERE id IN (SELECT raw_import_id FROM import_retractions)
), held AS (
    SELECT source_system, source_series_id, region, resolution, true AS is_import,
           id IN (FROM withdrawn) AS goes, NULL AS value
    FROM raw_imports
    UNION ALL
    SELECT source_system, source_series_id, region, resolution, false,
           raw_import_id IN (FROM withdrawn), value
    FROM measurements
)
SELECT source_system, source_series_id, region, resolution,
       count(*) FILTER (is_import AND goes) AS imports_deleted,
       count(*) FILTER (is_import AND NOT goes) AS imports_left,
       count(*) FILTER (NOT is_import AND goes) AS measurements_deleted,
       count(*) FILTER (NOT is_import AND NOT goes) AS measurements_left,
       (sum(value) FILTER (NOT goes))::DECIMAL(28, 6) AS value_sum_left
FROM held
GROUP BY ALL
