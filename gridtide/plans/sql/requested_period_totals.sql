-- uses: stored, normalize_request_times
WITH taken AS (
    SELECT request_id, id, value, observation_timestamp
    FROM normalize_request_times NATURAL JOIN load_requests NATURAL JOIN stored
    WHERE observation_timestamp >= start_utc AND coalesce(observation_timestamp <= end_utc, true)
)
SELECT request_id, count(id) AS row_count, count(id) - count(value) AS null_count,
       sum(value)::DECIMAL(28, 6) AS value_sum, min(observation_timestamp) AS first_observation,
       max(observation_timestamp) AS last_observation
FROM normalize_request_times LEFT JOIN taken USING (request_id)
WHERE status IN ('ok', 'end_before_start')
GROUP BY request_id
