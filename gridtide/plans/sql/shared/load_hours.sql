-- uses: hourly_system_features
-- The hours that have both a price and a forecast residual load.
SELECT region, observation_timestamp AS ts, year, day_ahead_price AS price,
       forecasted_residual_load AS residual,
       if(day_ahead_price < 0, 'negative_price', 'non_negative_price') AS price_group
FROM hourly_system_features
WHERE day_ahead_price IS NOT NULL AND forecasted_residual_load IS NOT NULL
