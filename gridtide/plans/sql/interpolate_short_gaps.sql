-- uses: stored
WITH neighbours AS (
    SELECT *, (value::DECIMAL(28, 6) * 1000000)::HUGEINT AS here, lead(here) OVER series AS there,
           (lead(observation_timestamp_ms) OVER series - observation_timestamp_ms) / 3600000 AS gap
    FROM stored
    WHERE resolution = 'hour' AND value IS NOT NULL
    WINDOW series AS (PARTITION BY source_system, source_series_id, region
                      ORDER BY observation_timestamp_ms, value)
), steps AS (
    SELECT *, gap::INT AS n, unnest(range(1, gap::INT)) AS step
    FROM neighbours
    WHERE gap IN (2, 3, 4)
), estimates AS (
    SELECT source_system, source_series_id, region, resolution,
           observation_timestamp + to_hours(step) AS observation_timestamp,
           here * (n - step) + there * step AS weighted,
           (sign(weighted) * ((2 * abs(weighted) + n) // (2 * n)))::DECIMAL(19, 0) * 0.000001
               AS estimate
    FROM steps
)
SELECT source_system, source_series_id, region, resolution, observation_timestamp,
       estimate::DECIMAL(18, 6) AS value, count(id) > 0 AS had_null_row
FROM estimates NATURAL LEFT JOIN (FROM stored WHERE value IS NULL)
GROUP BY ALL
