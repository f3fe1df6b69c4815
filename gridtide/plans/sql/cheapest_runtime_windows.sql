-- uses: priced_hours
WITH wanted AS (
    SELECT *, ts + to_hours(unnest(range(runtime_hours))) AS member
    FROM (SELECT region, ts, berlin, unnest([1, 2, 4, 6]) AS runtime_hours FROM priced_hours)
), windows AS (
    SELECT w.region, w.berlin::DATE AS local_date, runtime_hours, w.ts AS window_start_utc,
           sum(price)::DECIMAL(28, 6) AS price_sum, count(*) FILTER (price < 0) AS negative_hours
    FROM wanted w JOIN priced_hours h ON h.region = w.region AND h.ts = w.member
    GROUP BY w.region, w.berlin, runtime_hours, w.ts
    HAVING count(*) = runtime_hours
)
SELECT * FROM windows
QUALIFY row_number() OVER (PARTITION BY region, local_date, runtime_hours
                           ORDER BY price_sum, window_start_utc) = 1
