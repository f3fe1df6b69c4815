-- uses: negative_price_events
SELECT region, resolution, start_year AS year,
       count(*) AS number_of_negative_price_events,
       sum(duration_hours)::BIGINT AS negative_price_hours,
       median(duration_hours) AS median_event_duration_hours,
       min(duration_hours) AS min_event_duration_hours,
       min(min_day_ahead_price) AS yearly_min_day_ahead_price,
       avg(COLUMNS('^(duration_hours|(avg|min)_day_ahead_price|mae_.*_residual_load)$'))
           AS "avg_event_\1",
       avg(COLUMNS('^avg_(forecast.*_(residual_load|ratio|of_wind_solar))$')) AS "avg_event_\1",
       max(COLUMNS('^(?:max_)?(duration_hours|abs_.*_residual_load)$')) AS "max_event_\1"
FROM negative_price_events
GROUP BY region, resolution, start_year
