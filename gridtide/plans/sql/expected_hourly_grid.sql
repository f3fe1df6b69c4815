-- uses: stored
WITH hourly AS (SELECT * FROM stored WHERE resolution = 'hour'),
grids AS (
    SELECT region,
           generate_series(min(observation_timestamp_ms), max(observation_timestamp_ms), 3600000)
               AS times
    FROM hourly
    GROUP BY region
), series AS (
    SELECT DISTINCT source_system, source_series_id, series_name, region, resolution
    FROM hourly
    WHERE series_name <> 'nuclear_generation'
)
SELECT series.*, epoch_ms(unnest(times)) AS observation_timestamp
FROM series JOIN grids USING (region)
