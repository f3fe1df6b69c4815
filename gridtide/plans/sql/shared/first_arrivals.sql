-- Each key's first row in the feed, with its value as it would be stored.
SELECT * REPLACE (try_cast(value::VARCHAR AS DECIMAL(18, 6)) AS value)
FROM measurement_feed
QUALIFY row_number() OVER (
    PARTITION BY source_system, source_series_id, region, resolution, observation_timestamp_ms
    ORDER BY arrival_id) = 1
