-- uses: series_values
WITH stepped AS (
    SELECT *, epoch_ms(ts) - epoch_ms(lag(ts) OVER (PARTITION BY region ORDER BY ts)) AS step
    FROM series_values
    WHERE resolution = 'quarterhour' AND series_name = 'day_ahead_price' AND value < 0
), numbered AS (
    SELECT *, count(*) FILTER (step IS DISTINCT FROM 900000)
                  OVER (PARTITION BY region ORDER BY ts) AS event_id
    FROM stepped
)
SELECT region, event_id, min(ts) AS event_start_utc,
       max(ts) + INTERVAL 15 MINUTE AS event_end_utc_exclusive, count(*) / 4 AS duration_hours,
       min(value) AS min_day_ahead_price, sum(value) / 4 AS price_integral_eur_per_mwh_hour
FROM numbered
GROUP BY region, event_id
