-- uses: calendar_hours
SELECT region, calendar_type, count(*) AS total_hours,
       count(*) FILTER (price < 0) AS negative_price_hours,
       100 * negative_price_hours / total_hours AS negative_price_share_pct
FROM calendar_hours
GROUP BY region, calendar_type
