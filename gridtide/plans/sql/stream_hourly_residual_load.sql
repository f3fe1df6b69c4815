-- uses: first_arrivals
WITH measurements AS (FROM first_arrivals)
SELECT region, observation_timestamp, day_ahead_price, actual_residual_load,
       forecasted_residual_load
FROM ${hourly_system_features}
