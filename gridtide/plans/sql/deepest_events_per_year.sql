-- uses: price_events
SELECT year,
       (row_number() OVER (PARTITION BY year ORDER BY price_integral, began, region))::INT
           AS depth_rank,
       region, began AS event_start_utc, duration_hours, price_integral, min_price
FROM price_events
QUALIFY depth_rank <= 20
