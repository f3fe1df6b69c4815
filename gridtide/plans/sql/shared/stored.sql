-- The measurements with their time in UTC.
SELECT * REPLACE (epoch_ms(observation_timestamp_ms) AS observation_timestamp) FROM measurements
