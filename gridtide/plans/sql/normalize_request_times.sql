WITH texts AS (
    SELECT start_time AS text FROM load_requests UNION SELECT end_time FROM load_requests
), parts AS (
    SELECT text, try_cast(text[:19] AS TIMESTAMP) AS wall, text[20:] AS suffix
    FROM texts
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                  || '(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?')
), instants AS (
    -- Berlin's clocks change between 02:00 and 03:00, which takes the offset of the hour before.
    SELECT text, if(hour(wall) = 2, INTERVAL 1 HOUR, INTERVAL 0 HOUR) AS back,
           timezone('UTC', if(suffix = '', timezone('Europe/Berlin', wall - back) + back,
                              try_cast(text AS TIMESTAMPTZ))) AS utc
    FROM parts
)
SELECT request_id, s.utc AS start_utc, e.utc AS end_utc,
       CASE WHEN s.utc IS NULL THEN 'bad_start'
            WHEN e.utc IS NULL AND end_time IS NOT NULL THEN 'bad_end'
            WHEN e.utc < s.utc THEN 'end_before_start'
            ELSE 'ok' END AS status
FROM load_requests
LEFT JOIN instants s ON s.text = start_time
LEFT JOIN instants e ON e.text = end_time
