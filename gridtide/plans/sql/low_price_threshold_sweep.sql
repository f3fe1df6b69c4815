-- uses: priced_hours
WITH stepped AS (
    SELECT *,
           epoch_ms(ts) - epoch_ms(lag(ts) OVER (PARTITION BY region, threshold ORDER BY ts))
               AS step
    FROM (SELECT *, unnest([-10, 0, 10, 20]) AS threshold FROM priced_hours)
    WHERE price < threshold
), numbered AS (
    SELECT *, count(*) FILTER (step IS DISTINCT FROM 3600000)
                  OVER (PARTITION BY region, threshold ORDER BY ts) AS event_id
    FROM stepped
), runs AS (
    SELECT region, threshold, event_id, min(year) AS year, count(*) AS n, sum(price) AS total
    FROM numbered
    GROUP BY ALL
)
SELECT region, threshold, year, count(*) AS event_count, sum(n)::BIGINT AS event_hours,
       max(n) AS longest_event_hours, count(*) FILTER (n >= 4) AS events_of_4_hours,
       sum(total)::DECIMAL(28, 6) AS price_sum
FROM runs
GROUP BY ALL
