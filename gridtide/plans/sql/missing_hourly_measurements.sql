-- uses: stored, expected_hourly_grid
SELECT * FROM expected_hourly_grid
ANTI JOIN stored USING (source_system, source_series_id, region, resolution, observation_timestamp)
