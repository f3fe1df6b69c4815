-- uses: priced_hours
WITH days AS (
    SELECT region, berlin::DATE AS local_date, count(*) AS priced_hours,
           count(*) FILTER (price < 0) AS negative_hours
    FROM priced_hours
    GROUP BY ALL
)
SELECT *, (sum(days.priced_hours) OVER recent)::BIGINT AS priced_hours_30d,
       (sum(negative_hours) OVER recent)::BIGINT AS negative_hours_30d,
       100 * negative_hours_30d / priced_hours_30d AS negative_share_30d_pct
FROM days
WINDOW recent AS (PARTITION BY region ORDER BY local_date RANGE INTERVAL 29 DAY PRECEDING)
