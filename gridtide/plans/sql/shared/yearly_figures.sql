-- uses: priced_hours, yearly_event_duration_summary
SELECT region, year, count(DISTINCT berlin::DATE) AS priced_days, count(*) AS priced_hours,
       count(*) FILTER (price < 0) AS negative_price_hours,
       coalesce(negative_price_events, 0) AS negative_price_events, median_event_duration_hours
FROM priced_hours LEFT JOIN yearly_event_duration_summary USING (region, year)
GROUP BY ALL
