-- uses: calendar_hours
SELECT region, berlin::DATE AS local_date, calendar_type, count(*) AS priced_hours,
       count(*) FILTER (price < 0) AS negative_price_hours, min(price) AS min_price,
       avg(price) AS avg_price
FROM calendar_hours
GROUP BY ALL
