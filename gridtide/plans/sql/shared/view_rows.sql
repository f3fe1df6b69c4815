-- uses: measurement_quality_issues, missing_hourly_measurements, cleaned_measurements
-- uses: yearly_negative_price_event_summary
-- The region of every row of every view.
SELECT 'measurement_quality_issues' AS view_name, region FROM measurement_quality_issues
UNION ALL SELECT 'missing_hourly_measurements', region FROM missing_hourly_measurements
UNION ALL SELECT 'cleaned_measurements', region FROM cleaned_measurements
UNION ALL SELECT 'hourly_market_features', region FROM hourly_market_features
UNION ALL SELECT 'hourly_calendar_features', region FROM hourly_calendar_features
UNION ALL SELECT 'hourly_system_features', region FROM hourly_system_features
UNION ALL SELECT 'hourly_negative_price_features', region FROM hourly_negative_price_features
UNION ALL SELECT 'negative_price_event_hours', region FROM negative_price_event_hours
UNION ALL SELECT 'negative_price_events', region FROM negative_price_events
UNION ALL SELECT 'yearly_negative_price_event_summary', region
          FROM yearly_negative_price_event_summary
