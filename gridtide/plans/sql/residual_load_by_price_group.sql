-- uses: load_hours
SELECT region, ts AS observation_timestamp, price_group, residual AS forecasted_residual_load
FROM load_hours
