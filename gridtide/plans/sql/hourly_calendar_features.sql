-- uses: hourly_market_features
WITH clocked AS (
    SELECT *, timezone('Europe/Berlin', timezone('UTC', observation_timestamp)) AS local_timestamp,
           local_timestamp::DATE AS local_date
    FROM hourly_market_features
), observed AS (SELECT * FROM holidays WHERE region IN ('DE', 'LU'))
SELECT *,
       hour(local_timestamp)::INT AS local_hour,
       isodow(local_date)::INT AS day_of_week,
       week(local_date)::INT AS calendar_week,
       month(local_date)::INT AS month,
       year(local_date)::INT AS year,
       day_of_week > 5 AS is_weekend,
       local_date IN (SELECT holiday_date FROM observed WHERE is_nationwide) AS is_holiday_de_lu,
       (SELECT array_to_string(list_sort(list(DISTINCT holiday_name)), ', ')
        FROM observed WHERE holiday_date = local_date) AS holiday_name,
       if(local_hour >= 6 AND local_hour < 22, 'day', 'night') AS day_night,
       ['winter', 'spring', 'summer', 'autumn'][month % 12 // 3 + 1] AS season
FROM clocked
