-- uses: first_arrivals
WITH measurements AS (FROM first_arrivals),
hourly AS (FROM ${series_values} WHERE resolution = 'hour')
SELECT region, ts AS observation_timestamp, a.series_name, a.value AS actual_value,
       f.value AS forecast_value,
       (a.value::DECIMAL(20, 6) - f.value)::DECIMAL(28, 6) AS forecast_error
FROM hourly a JOIN hourly f USING (region, ts)
WHERE f.series_name = 'forecasted_' || a.series_name AND a.series_name IN (
    'grid_load', 'onshore_wind_generation', 'offshore_wind_generation', 'photovoltaics_generation')
