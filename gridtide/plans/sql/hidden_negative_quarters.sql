-- uses: priced_hours, series_values
WITH compared AS (
    SELECT h.region, h.ts, h.berlin, h.price, count(*) FILTER (q.value < 0) AS negative
    FROM (SELECT *, ts + to_minutes(unnest([0, 15, 30, 45])) AS quarter_ts FROM priced_hours) h
    JOIN series_values q ON q.region = h.region AND q.ts = h.quarter_ts
    WHERE q.resolution = 'quarterhour' AND q.series_name = 'day_ahead_price'
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT region, year(berlin)::INT AS year, month(berlin)::INT AS month, count(*) AS compared_hours,
       count(*) FILTER (price < 0) AS negative_hours, sum(negative)::BIGINT AS negative_quarters,
       sum(if(price < 0, 0, negative))::BIGINT AS hidden_quarters,
       sum(if(price < 0, 4 - negative, 0))::BIGINT AS overstated_quarters
FROM compared
GROUP BY ALL
