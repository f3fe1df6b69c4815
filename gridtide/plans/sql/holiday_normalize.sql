-- uses: holiday_tables
WITH records AS (
    SELECT file_id, header, unnest(lines[2:]) AS cells,
           (generate_subscripts(lines[2:], 1) - 1)::INT AS record_index
    FROM holiday_tables
    WHERE missing = []
), stripped AS (
    SELECT *, cells[list_position(header, 'holiday_date')] AS date_text,
           [nullif(regexp_replace(cell, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'), '')
            FOR cell IN cells] AS bare,
           lower(bare[list_position(header, 'is_nationwide')]) AS flag
    FROM records
)
SELECT file_id, record_index,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
            THEN try_cast(date_text AS DATE) END AS holiday_date,
       bare[list_position(header, 'holiday_name')] AS holiday_name,
       bare[list_position(header, 'region')] AS region,
       CASE WHEN flag IN ('true', 't', '1', 'yes', 'y') THEN true
            WHEN flag IN ('false', 'f', '0', 'no', 'n') THEN false END AS is_nationwide,
       nullif(cells[list_position(header, 'source')], '') AS source
FROM stripped
