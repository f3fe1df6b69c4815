-- uses: load_hours
SELECT region, ts AS observation_timestamp, price AS day_ahead_price,
       residual AS forecasted_residual_load,
       (ntile(10) OVER (ORDER BY residual, region, ts))::INT AS residual_load_decile
FROM load_hours
