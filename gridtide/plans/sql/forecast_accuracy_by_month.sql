-- uses: hourly_system_features
WITH errors AS (
    UNPIVOT (SELECT region, year, month, COLUMNS('^forecast_error_(.*)') AS "\1"
             FROM hourly_system_features)
    ON grid_load, wind_generation, solar_generation, residual_load
    INTO NAME measure VALUE miss
)
SELECT region, year, month, measure, count(*) AS compared_hours, avg(miss) AS bias,
       avg(abs(miss)) AS mae, sqrt(avg(miss::DOUBLE ** 2)) AS rmse, max(abs(miss)) AS max_abs_error
FROM errors
GROUP BY ALL
