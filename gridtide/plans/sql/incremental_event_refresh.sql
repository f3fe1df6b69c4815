-- uses: first_arrivals
WITH loaded AS (
    FROM measurements
    UNION ALL BY NAME
    FROM first_arrivals
    ANTI JOIN measurements
        USING (source_system, source_series_id, region, resolution, observation_timestamp_ms)
), earlier AS ${price_events},
later AS (WITH measurements AS (FROM loaded) FROM ${price_events})
SELECT region, began AS event_start_utc,
       CASE WHEN earlier.event_id IS NULL THEN 'added'
            WHEN later.event_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       earlier.duration_hours AS old_duration_hours, later.duration_hours AS new_duration_hours,
       earlier.price_integral AS old_price_integral, later.price_integral AS new_price_integral
FROM earlier FULL JOIN later USING (region, began)
WHERE old_duration_hours IS DISTINCT FROM new_duration_hours
   OR old_price_integral IS DISTINCT FROM new_price_integral
