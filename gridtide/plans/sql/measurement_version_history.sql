WITH lined_up AS (
    SELECT source_system, source_series_id, region, resolution, observation_timestamp_ms,
           try_cast(value::VARCHAR AS DECIMAL(18, 6)) AS value, arrival_id,
           received_at::TIMESTAMP AS valid_from
    FROM measurement_feed
    UNION ALL BY NAME
    SELECT source_system, source_series_id, region, resolution, observation_timestamp_ms,
           first(value ORDER BY id) AS value
    FROM measurements SEMI JOIN measurement_feed
        USING (source_system, source_series_id, region, resolution, observation_timestamp_ms)
    GROUP BY ALL
), changes AS (
    FROM lined_up
    WINDOW arrivals AS (
        PARTITION BY source_system, source_series_id, region, resolution, observation_timestamp_ms
        ORDER BY arrival_id NULLS FIRST)
    QUALIFY row_number() OVER arrivals = 1 OR value IS DISTINCT FROM lag(value) OVER arrivals
)
SELECT *, row_number() OVER versions AS version, lead(valid_from) OVER versions AS valid_to
FROM changes
WINDOW versions AS (
    PARTITION BY source_system, source_series_id, region, resolution, observation_timestamp_ms
    ORDER BY arrival_id NULLS FIRST)
