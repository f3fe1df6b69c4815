WITH checked AS (
    SELECT *, try_cast(raw_payload AS JSON) AS payload,
           coalesce(json_type(payload) = 'OBJECT' AND json_exists(payload, '$.series'), false)
               AS is_valid
    FROM raw_imports
), entries AS (
    SELECT * EXCLUDE (pairs), unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place
    FROM (SELECT id, source_system, source_series_id, region, resolution, chunk_timestamp_ms,
                 json_extract(payload, '$.series[*]') AS pairs
          FROM checked WHERE is_valid)
), pairs AS (
    SELECT *, epoch_ms(try_cast(pair ->> 0 AS BIGINT)) AS instant,
           try_cast(pair ->> 1 AS DECIMAL(18, 6)) AS value
    FROM entries WHERE instant IS NOT NULL
), ranked AS (
    SELECT id, place, value,
           instant BETWEEN '2021-12-31 23:00:00' AND '2025-12-31 22:00:00'
           AND row_number() OVER (
               PARTITION BY source_system, source_series_id, region, resolution, instant
               ORDER BY chunk_timestamp_ms, id, place) = 1 AS wins
    FROM pairs
)
SELECT id AS raw_import_id, is_valid, count(place) AS pair_count,
       count(*) FILTER (wins) AS row_count, count(*) FILTER (wins AND value IS NULL) AS null_count,
       (sum(value) FILTER (wins))::DECIMAL(28, 6) AS value_sum
FROM checked LEFT JOIN ranked USING (id)
GROUP BY id, is_valid
