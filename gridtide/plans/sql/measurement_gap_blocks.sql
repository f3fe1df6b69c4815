-- uses: stored
WITH hourly AS (
    SELECT * FROM stored WHERE resolution = 'hour' AND series_name <> 'nuclear_generation'
), blocks AS (
    SELECT source_system, source_series_id, region, resolution, observation_timestamp AS last_good,
           lead(observation_timestamp) OVER (
               PARTITION BY source_system, source_series_id, region
               ORDER BY observation_timestamp) AS next_good
    FROM hourly
    WHERE value IS NOT NULL
    QUALIFY next_good > last_good + INTERVAL 1 HOUR
)
SELECT blocks.*, (epoch_ms(next_good) - epoch_ms(last_good)) / 3600000 - 1 AS lost_hours,
       count(*) FILTER (observation_timestamp > last_good AND observation_timestamp < next_good)
           AS null_rows
FROM blocks NATURAL LEFT JOIN (FROM hourly WHERE value IS NULL)
GROUP BY ALL
