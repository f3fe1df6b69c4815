-- uses: priced_hours
WITH dated AS (
    SELECT region, price, coalesce(holiday_regions, ['DE', 'LU']) AS calendars,
           timezone(coalesce(known.name, 'Europe/Berlin'), timezone('UTC', ts))::DATE AS local_date
    FROM priced_hours
    LEFT JOIN market_zones USING (region)
    LEFT JOIN pg_timezone_names() known ON known.name = time_zone
), labelled AS (
    SELECT *,
           CASE WHEN EXISTS (FROM holidays h WHERE is_nationwide AND holiday_date = local_date
                             AND list_contains(calendars, h.region)) THEN 'holiday'
                WHEN isodow(local_date) > 5 THEN 'weekend'
                ELSE 'weekday' END AS calendar_type
    FROM dated
)
SELECT region, year(local_date)::INT AS year, calendar_type, count(*) AS total_hours,
       count(*) FILTER (price < 0) AS negative_price_hours,
       100 * negative_price_hours / total_hours AS negative_price_share_pct
FROM labelled
GROUP BY region, year, calendar_type
