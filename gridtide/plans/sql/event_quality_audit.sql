-- uses: negative_price_events, hourly_market_features
-- uses: measurement_quality_issues, missing_hourly_measurements
WITH issues AS (
    FROM measurement_quality_issues WHERE resolution = 'hour'
), price_states AS (
    SELECT region, observation_timestamp, arg_min(state, precedence) AS state
    FROM (
        SELECT region, observation_timestamp, 'priced' AS state, 1 AS precedence
        FROM hourly_market_features WHERE day_ahead_price IS NOT NULL
        UNION ALL
        SELECT region, observation_timestamp, 'null_price', 2
        FROM issues WHERE series_name = 'day_ahead_price'
        UNION ALL
        SELECT region, observation_timestamp, 'missing_price', 3
        FROM missing_hourly_measurements WHERE series_name = 'day_ahead_price'
    )
    GROUP BY ALL
)
SELECT e.region, event_id, event_start_utc, duration_hours,
       coalesce(earlier.state, 'unobserved') AS hour_before,
       coalesce(later.state, 'unobserved') AS hour_after,
       (SELECT count(*) FROM issues i
        WHERE i.region = e.region AND i.observation_timestamp >= event_start_utc
          AND i.observation_timestamp < event_end_utc_exclusive) AS quality_issues,
       (SELECT count(*) FROM missing_hourly_measurements m
        WHERE m.region = e.region AND m.observation_timestamp >= event_start_utc
          AND m.observation_timestamp < event_end_utc_exclusive) AS missing_measurements
FROM negative_price_events e
LEFT JOIN price_states earlier ON earlier.region = e.region
    AND earlier.observation_timestamp = event_start_utc - INTERVAL 1 HOUR
LEFT JOIN price_states later ON later.region = e.region
    AND later.observation_timestamp = event_end_utc_exclusive
