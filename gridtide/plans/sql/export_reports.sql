-- uses: negative_hours_per_year, month_hour_matrix, negative_share_by_calendar_type
-- uses: residual_load_box_stats, negative_share_by_residual_load_decile, wind_solar_share_by_year
-- uses: negative_hours_and_events_by_year, event_duration_distribution
-- uses: yearly_event_duration_summary, event_duration_vs_price_integral
-- uses: usable_events_by_runtime_year
SELECT 'negative_hours_per_year' AS report_name, count(*) AS row_count FROM negative_hours_per_year
UNION ALL SELECT 'month_hour_matrix', count(*) FROM month_hour_matrix
UNION ALL SELECT 'negative_share_by_calendar_type', count(*) FROM negative_share_by_calendar_type
UNION ALL SELECT 'residual_load_box_stats', count(*) FROM residual_load_box_stats
UNION ALL SELECT 'negative_share_by_residual_load_decile', count(*)
          FROM negative_share_by_residual_load_decile
UNION ALL SELECT 'wind_solar_share_by_year', count(*) FROM wind_solar_share_by_year
UNION ALL SELECT 'negative_hours_and_events_by_year', count(*)
          FROM negative_hours_and_events_by_year
UNION ALL SELECT 'event_duration_distribution', count(*) FROM event_duration_distribution
UNION ALL SELECT 'yearly_event_duration_summary', count(*) FROM yearly_event_duration_summary
UNION ALL SELECT 'event_duration_vs_price_integral', count(*) FROM event_duration_vs_price_integral
UNION ALL SELECT 'usable_events_by_runtime_year', count(*) FROM usable_events_by_runtime_year
