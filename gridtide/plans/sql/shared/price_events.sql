-- uses: priced_hours
WITH stepped AS (
    SELECT *, epoch_ms(ts) - epoch_ms(lag(ts) OVER (PARTITION BY region ORDER BY ts)) AS step
    FROM priced_hours
    WHERE price < 0
), numbered AS (
    SELECT *, count(*) FILTER (step IS DISTINCT FROM 3600000)
                  OVER (PARTITION BY region ORDER BY ts) AS event_id
    FROM stepped
)
SELECT region, event_id, min(year) AS year, min(ts) AS began, max(ts) + INTERVAL 1 HOUR AS ended,
       count(*) AS duration_hours, min(price) AS min_price,
       sum(price)::DECIMAL(28, 6) AS price_integral
FROM numbered
GROUP BY region, event_id
