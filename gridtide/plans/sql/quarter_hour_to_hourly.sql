-- uses: cleaned_measurements
SELECT source_system, source_series_id, region, unit,
       date_trunc('hour', observation_timestamp) AS hour_start, count(*) AS quarter_count,
       count(*) FILTER (value < 0) AS negative_quarters,
       CASE WHEN count(*) = 4 THEN round(sum(value) * if(unit = 'EUR/MWh', 0.25, 1), 6)
       END::DECIMAL(28, 6) AS hourly_value
FROM cleaned_measurements
WHERE resolution = 'quarterhour'
GROUP BY source_system, source_series_id, region, unit, hour_start
