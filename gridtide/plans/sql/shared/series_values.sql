-- uses: stored
-- The greatest value per region, resolution, series and time, with the Berlin wall clock.
SELECT region, resolution, series_name, observation_timestamp AS ts,
       timezone('Europe/Berlin', timezone('UTC', observation_timestamp)) AS berlin,
       max(value) AS value
FROM stored
WHERE value IS NOT NULL
GROUP BY ALL
