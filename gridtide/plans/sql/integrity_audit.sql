WITH entries AS (
    SELECT 'raw_imports' AS table_name, id AS first_column,
           [source_system, source_series_id, region, resolution, chunk_timestamp_ms::TEXT]
               AS natural_key,
           list_position([UNPACK(COLUMNS(*)::TEXT)], NULL) > 0 AS has_null, NULL AS parent
    FROM raw_imports
    UNION ALL
    SELECT 'holidays', id, [holiday_date::TEXT, region, holiday_name],
           list_position([UNPACK(COLUMNS(* EXCLUDE source)::TEXT)], NULL) > 0, NULL
    FROM holidays
    UNION ALL
    SELECT 'measurements', id,
           [source_system, source_series_id, region, resolution, observation_timestamp_ms::TEXT],
           list_position([UNPACK(COLUMNS(* EXCLUDE value)::TEXT)], NULL) > 0, raw_import_id
    FROM measurements
    UNION ALL
    SELECT 'measurement_feed', arrival_id,
           [source_system, source_series_id, region, resolution, observation_timestamp_ms::TEXT],
           list_position([UNPACK(COLUMNS(* EXCLUDE value)::TEXT)], NULL) > 0, raw_import_id
    FROM measurement_feed
), counts AS (
    SELECT table_name,
           MAP {'not_null': count(*) FILTER (has_null),
                'primary_key': count(*) - count(DISTINCT [first_column]),
                'unique_key': count(*) - count(DISTINCT natural_key),
                'foreign_key': count(*) FILTER (parent NOT IN (SELECT id FROM raw_imports))}
               AS found
    FROM entries
    GROUP BY table_name
), rules AS (
    SELECT table_name, unnest(['not_null', 'primary_key', 'unique_key', 'foreign_key']) AS rule
    FROM unnest(['raw_imports', 'holidays', 'measurements', 'measurement_feed']) t(table_name)
)
SELECT table_name, rule, coalesce(found[rule], 0) AS violations
FROM rules LEFT JOIN counts USING (table_name)
WHERE rule <> 'foreign_key' OR table_name LIKE 'measurement%'
