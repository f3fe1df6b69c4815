-- uses: extract_measurements
SELECT * FROM extract_measurements
WHERE observation_timestamp BETWEEN '2021-12-31 23:00:00' AND '2025-12-31 22:00:00'
