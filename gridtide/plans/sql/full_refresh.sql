-- uses: holiday_file_validate, ingest_series_batch, batch_inserts
-- The views' row counts don't depend on the holidays, so only the measurements are updated here.
WITH loaded AS (FROM measurements UNION ALL BY NAME FROM batch_inserts),
view_counts AS (WITH measurements AS (FROM loaded) FROM ${publish_views}),
view_names AS (
    SELECT unnest(['measurement_quality_issues', 'missing_hourly_measurements',
                   'cleaned_measurements', 'hourly_market_features', 'hourly_calendar_features',
                   'hourly_system_features', 'hourly_negative_price_features',
                   'negative_price_event_hours', 'negative_price_events',
                   'yearly_negative_price_event_summary']) AS view_name
)
SELECT 'holidays' AS stage, 'holidays' AS name, coalesce(sum(record_count), 0)::BIGINT AS row_count,
       NULL::BIGINT AS chunk_count
FROM holiday_file_validate
WHERE status = 'ok'
UNION ALL
SELECT 'series', series_name, coalesce(sum(measurement_row_count), 0)::BIGINT,
       coalesce(sum(processed_chunk_count), 0)::BIGINT
FROM series_catalog NATURAL LEFT JOIN ingest_series_batch
WHERE is_active
GROUP BY series_name
UNION ALL
SELECT 'views', view_name, coalesce(sum(row_count), 0)::BIGINT, NULL
FROM view_names NATURAL LEFT JOIN view_counts
GROUP BY view_name
