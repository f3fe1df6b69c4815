-- uses: negative_price_event_hours
SELECT region, resolution, event_id,
       min(observation_timestamp) AS event_start_utc,
       max(observation_timestamp) AS event_last_hour_utc,
       event_last_hour_utc + INTERVAL 1 HOUR AS event_end_utc_exclusive,
       min(local_timestamp) AS event_start_local,
       max(local_timestamp) AS event_last_hour_local,
       event_last_hour_local + INTERVAL 1 HOUR AS event_end_local_exclusive,
       max(event_hour_index) AS duration_hours,
       arg_min(COLUMNS('^(year|month|calendar_week|season|day_of_week|local_hour)$'),
               event_hour_index) AS "start_\1",
       max(is_weekend) AS contains_weekend,
       max(is_holiday_de_lu) AS contains_holiday,
       sum(day_ahead_price)::DECIMAL(28, 6) AS price_integral_eur_per_mwh_hour,
       avg(COLUMNS('^(day_ahead|(actual|forecasted)_(grid|wind|solar|residual)|forecast_error)_.*'))
           AS "avg_\0",
       avg(COLUMNS('^abs_(forecast_error_.*)')) AS "mae_\1",
       min(COLUMNS('^(day_ahead_price|(actual|forecasted)_residual_load)$')) AS "min_\0",
       max(COLUMNS('^(day_ahead_price|abs_forecast_error_.*)$')) AS "max_\0"
FROM negative_price_event_hours
GROUP BY region, resolution, event_id
