-- uses: priced_hours
SELECT region, year, count(*) FILTER (price < 0) AS negative_price_hours
FROM priced_hours
GROUP BY ALL
