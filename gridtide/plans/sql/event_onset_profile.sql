-- uses: price_events, hourly_system_features
SELECT e.region, offset_hours, count(*) AS event_count, avg(day_ahead_price) AS avg_price,
       avg(forecasted_residual_load) AS avg_forecasted_residual_load
FROM (SELECT region, began, unnest(range(-6, 7))::INT AS offset_hours FROM price_events) e
JOIN hourly_system_features h
    ON h.region = e.region AND h.observation_timestamp = e.began + to_hours(offset_hours)
WHERE day_ahead_price IS NOT NULL
GROUP BY ALL
