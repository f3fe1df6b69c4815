-- uses: ingest_holidays, stream_daily_price_summary
WITH new_summary AS (
    WITH holidays AS (FROM ingest_holidays) FROM ${stream_daily_price_summary}
), new_days AS (
    WITH holidays AS (FROM ingest_holidays)
    SELECT DISTINCT region, local_date, is_holiday_de_lu, holiday_name
    FROM ${hourly_calendar_features}
)
SELECT region, local_date, earlier.calendar_type AS old_calendar_type, new_summary.calendar_type,
       is_holiday_de_lu, holiday_name, new_summary.priced_hours, new_summary.negative_price_hours
FROM new_summary
JOIN stream_daily_price_summary earlier USING (region, local_date)
JOIN new_days USING (region, local_date)
