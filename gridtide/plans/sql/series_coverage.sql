-- uses: stored
WITH series AS (
    SELECT source_system, source_series_id, region, resolution, stored.series_name, display_name,
           category, is_active, count(*) AS row_count, count(*) - count(value) AS null_count,
           min(observation_timestamp) AS first_observation,
           max(observation_timestamp) AS last_observation
    FROM stored LEFT JOIN series_catalog USING (source_series_id)
    GROUP BY ALL
)
SELECT *, min(first_observation) OVER (PARTITION BY region, resolution) AS region_first,
       max(last_observation) OVER (PARTITION BY region, resolution) AS region_last
FROM series
