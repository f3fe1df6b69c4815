-- uses: first_arrivals
-- The rows that inserting the feed adds, without the ids that the store gives them.
SELECT * EXCLUDE (arrival_id, received_at)
         REPLACE (epoch_ms(observation_timestamp_ms) AS observation_timestamp)
FROM first_arrivals
ANTI JOIN measurements
    USING (source_system, source_series_id, region, resolution, observation_timestamp_ms)
