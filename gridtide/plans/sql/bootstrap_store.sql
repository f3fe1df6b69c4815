-- uses: holiday_calendar_export
WITH no_rows AS (FROM measurements WHERE false),
loaded AS (WITH measurements AS (FROM no_rows) FROM ${batch_inserts}),
hours AS (
    WITH measurements AS (FROM no_rows UNION ALL BY NAME FROM loaded),
         holidays AS (FROM holiday_calendar_export)
    FROM ${hourly_calendar_features}
)
SELECT region, local_date, is_holiday_de_lu, holiday_name, count(*) AS feature_hours,
       count(day_ahead_price) AS priced_hours,
       count(*) FILTER (day_ahead_price < 0) AS negative_price_hours
FROM hours
GROUP BY ALL
