-- uses: calendar_hours
WITH labelled AS (
    SELECT region, price, calendar_type AS kind,
           ['winter', 'spring', 'summer', 'autumn'][month(berlin) % 12 // 3 + 1] AS time_of_year,
           if(hour(berlin) >= 6 AND hour(berlin) < 22, 'day', 'night') AS time_of_day
    FROM calendar_hours
)
SELECT region, coalesce(time_of_year, 'all') AS season, coalesce(kind, 'all') AS calendar_type,
       coalesce(time_of_day, 'all') AS day_night, count(*) AS total_hours,
       count(*) FILTER (price < 0) AS negative_price_hours,
       100 * negative_price_hours / total_hours AS negative_price_share_pct
FROM labelled
GROUP BY region, CUBE (time_of_year, kind, time_of_day)
