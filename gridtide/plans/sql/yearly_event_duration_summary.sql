-- uses: price_events
SELECT region, year, count(*) AS negative_price_events,
       median(duration_hours) AS median_event_duration_hours
FROM price_events
GROUP BY ALL
