-- uses: price_events
SELECT region, duration_hours, count(*) AS event_count FROM price_events GROUP BY ALL
