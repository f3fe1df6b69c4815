WITH entries AS (
    SELECT id, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place
    FROM (SELECT id, json_extract(try_cast(raw_payload AS JSON), '$.series[*]') AS pairs
          FROM raw_imports)
), replayed AS (
    SELECT id AS raw_import_id, try_cast(pair ->> 0 AS BIGINT) AS observation_timestamp_ms, place,
           try_cast(pair ->> 1 AS DECIMAL(18, 6)) AS payload_value
    FROM entries
    WHERE observation_timestamp_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, observation_timestamp_ms ORDER BY place) = 1
), findings AS (
    SELECT raw_import_id, observation_timestamp_ms, id AS measurement_id,
           CASE WHEN id IS NULL THEN 'not_loaded'
                WHEN raw_import_id NOT IN (SELECT r.id FROM raw_imports r) THEN 'no_raw_import'
                WHEN place IS NULL THEN 'not_in_payload'
                WHEN value IS DISTINCT FROM payload_value THEN 'value_differs' END AS finding,
           value AS stored_value, payload_value
    FROM replayed FULL JOIN measurements USING (raw_import_id, observation_timestamp_ms)
)
SELECT * FROM findings WHERE finding IS NOT NULL
