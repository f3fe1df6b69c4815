-- uses: price_events
SELECT region, year, minimum_runtime_hours,
       count(*) FILTER (duration_hours >= minimum_runtime_hours) AS usable_negative_price_events,
       100 * usable_negative_price_events / count(*) AS usable_event_share_pct
FROM (SELECT *, unnest([1, 2, 4, 6]) AS minimum_runtime_hours FROM price_events)
GROUP BY region, year, minimum_runtime_hours
