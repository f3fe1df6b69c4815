-- uses: price_events
SELECT region, event_id, year::VARCHAR AS start_year, duration_hours,
       -price_integral::DOUBLE AS abs_price_integral
FROM price_events
