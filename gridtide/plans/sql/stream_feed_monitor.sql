WITH distinct_rows AS (
    SELECT DISTINCT *, series_name <> 'nuclear_generation' AS checked FROM measurement_feed
)
SELECT region, make_timestamp(epoch_us(received_at))::DATE AS received_date, count(*) AS arrivals,
       count(*) FILTER (epoch_us(received_at) - epoch_us(observation_timestamp) > 86400000000)
           AS late_arrivals,
       count(*) FILTER (checked AND (value IS NULL OR isnan(value))) AS missing_value,
       count(*) FILTER (checked AND value < 0 AND suffix(series_name, 'generation'))
           AS negative_generation,
       count(*) FILTER (value < 0 AND series_name = 'grid_load') AS negative_load
FROM distinct_rows
GROUP BY ALL
