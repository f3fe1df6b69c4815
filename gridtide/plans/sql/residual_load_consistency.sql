-- uses: hourly_system_features, series_values
SELECT h.region, year, month, count(*) AS compared_hours,
       count(*) FILTER (abs(value - actual_residual_load) > 1) AS mismatched_hours,
       max(abs(value - actual_residual_load))::DECIMAL(28, 6) AS max_abs_difference
FROM hourly_system_features h
JOIN series_values v
    ON v.region = h.region AND v.resolution = h.resolution AND v.ts = h.observation_timestamp
WHERE series_name = 'residual_load' AND actual_residual_load IS NOT NULL
GROUP BY ALL
