-- uses: priced_hours, negative_hours_month_hour
WITH cells AS (
    SELECT region, (cell // 24 + 1)::INT AS month, (cell % 24)::INT AS local_hour
    FROM (SELECT region, unnest(range(288)) AS cell FROM (SELECT DISTINCT region FROM priced_hours))
)
SELECT region, month, local_hour, coalesce(negative_price_hours, 0) AS negative_price_hours
FROM cells LEFT JOIN negative_hours_month_hour USING (region, month, local_hour)
