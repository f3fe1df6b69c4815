-- uses: price_events
WITH waits AS (
    SELECT *, (epoch_ms(began) - epoch_ms(lag(ended) OVER earlier)) / 3600000 AS wait
    FROM (SELECT *, unnest([1, 2, 4, 6]) AS minimum_runtime_hours FROM price_events)
    WHERE duration_hours >= minimum_runtime_hours
    WINDOW earlier AS (PARTITION BY region, minimum_runtime_hours ORDER BY began)
)
SELECT region, minimum_runtime_hours, year, count(*) AS wait_count,
       median(wait) AS median_wait_hours, max(wait) AS max_wait_hours
FROM waits
WHERE wait IS NOT NULL
GROUP BY ALL
