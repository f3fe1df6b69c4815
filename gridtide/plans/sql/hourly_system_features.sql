-- uses: hourly_calendar_features
SELECT region, resolution, observation_timestamp, local_timestamp, local_date, year, month,
       calendar_week, day_of_week, local_hour, season, is_weekend, is_holiday_de_lu, holiday_name,
       day_night, day_ahead_price,
       actual_grid_load, actual_onshore_wind_generation, actual_offshore_wind_generation,
       actual_solar_generation, forecasted_grid_load, forecasted_onshore_wind_generation,
       forecasted_offshore_wind_generation, forecasted_solar_generation,
       a.wind::DECIMAL(28, 6) AS actual_wind_generation,
       f.wind::DECIMAL(28, 6) AS forecasted_wind_generation,
       (a.wind + a.sun)::DECIMAL(28, 6) AS actual_wind_solar_generation,
       (f.wind + f.sun)::DECIMAL(28, 6) AS forecasted_wind_solar_generation,
       (a.grid - a.wind - a.sun)::DECIMAL(28, 6) AS actual_residual_load,
       (f.grid - f.wind - f.sun)::DECIMAL(28, 6) AS forecasted_residual_load,
       (a.wind + a.sun) / nullif(a.grid, 0) AS actual_wind_solar_load_ratio,
       (f.wind + f.sun) / nullif(f.grid, 0) AS forecasted_wind_solar_load_ratio,
       a.sun / nullif(a.wind + a.sun, 0) AS actual_solar_share_of_wind_solar,
       a.wind / nullif(a.wind + a.sun, 0) AS actual_wind_share_of_wind_solar,
       f.sun / nullif(f.wind + f.sun, 0) AS forecasted_solar_share_of_wind_solar,
       f.wind / nullif(f.wind + f.sun, 0) AS forecasted_wind_share_of_wind_solar,
       (a.grid - f.grid)::DECIMAL(28, 6) AS forecast_error_grid_load,
       (a.wind - f.wind)::DECIMAL(28, 6) AS forecast_error_wind_generation,
       (a.sun - f.sun)::DECIMAL(28, 6) AS forecast_error_solar_generation,
       (actual_residual_load - forecasted_residual_load)::DECIMAL(28, 6)
           AS forecast_error_residual_load,
       abs(forecast_error_grid_load) AS abs_forecast_error_grid_load,
       abs(forecast_error_wind_generation) AS abs_forecast_error_wind_generation,
       abs(forecast_error_solar_generation) AS abs_forecast_error_solar_generation,
       abs(forecast_error_residual_load) AS abs_forecast_error_residual_load
FROM (
    SELECT *,
           {grid: actual_grid_load::DECIMAL(20, 6),
            wind: actual_onshore_wind_generation::DECIMAL(20, 6) + actual_offshore_wind_generation,
            sun: actual_solar_generation::DECIMAL(20, 6)} AS a,
           {grid: forecasted_grid_load::DECIMAL(20, 6),
            wind: forecasted_onshore_wind_generation::DECIMAL(20, 6)
                  + forecasted_offshore_wind_generation,
            sun: forecasted_solar_generation::DECIMAL(20, 6)} AS f
    FROM hourly_calendar_features
)
