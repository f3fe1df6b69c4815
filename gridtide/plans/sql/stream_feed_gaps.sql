WITH seen AS (
    SELECT DISTINCT source_system, source_series_id, region, resolution,
           epoch_ms(observation_timestamp_ms) AS last_seen
    FROM measurement_feed
    WHERE resolution = 'hour' AND series_name <> 'nuclear_generation'
)
SELECT *, lead(last_seen) OVER series AS next_seen,
       ceil((epoch_ms(next_seen) - epoch_ms(last_seen)) / 3600000)::BIGINT - 1 AS missing_hours
FROM seen
WINDOW series AS (PARTITION BY source_system, source_series_id, region ORDER BY last_seen)
QUALIFY missing_hours > 0
