-- uses: negative_hours_per_year, price_events
WITH years AS (SELECT * FROM negative_hours_per_year WHERE negative_price_hours > 0)
SELECT region, year, 'Negative price hours' AS metric, negative_price_hours AS count FROM years
UNION ALL
SELECT region, year, 'Negative price events', count(event_id)
FROM years LEFT JOIN price_events USING (region, year)
GROUP BY ALL
