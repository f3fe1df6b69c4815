-- uses: first_arrivals
WITH measurements AS (FROM first_arrivals)
SELECT region, began AS event_start_utc, ended AS event_end_utc_exclusive, duration_hours,
       min_price AS min_day_ahead_price, price_integral
FROM ${price_events}
