-- uses: priced_hours
SELECT region, month(berlin)::INT AS month, hour(berlin)::INT AS local_hour,
       count(*) AS negative_price_hours
FROM priced_hours
WHERE price < 0
GROUP BY ALL
