-- uses: series_values
WITH mapped AS (
    SELECT region, resolution, ts, map(list(series_name), list(value)) AS v
    FROM series_values
    WHERE resolution = 'hour'
    GROUP BY ALL
)
SELECT region, resolution, ts AS observation_timestamp,
       v['day_ahead_price'] AS day_ahead_price,
       v['grid_load'] AS actual_grid_load,
       v['offshore_wind_generation'] AS actual_offshore_wind_generation,
       v['onshore_wind_generation'] AS actual_onshore_wind_generation,
       v['photovoltaics_generation'] AS actual_solar_generation,
       v['forecasted_grid_load'] AS forecasted_grid_load,
       v['forecasted_offshore_wind_generation'] AS forecasted_offshore_wind_generation,
       v['forecasted_onshore_wind_generation'] AS forecasted_onshore_wind_generation,
       v['forecasted_photovoltaics_generation'] AS forecasted_solar_generation
FROM mapped
