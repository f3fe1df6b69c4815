-- uses: holiday_tables, holiday_normalize
WITH counts AS (
    SELECT file_id, count(record_index) AS record_count,
           record_count - count(holiday_date) AS bad_dates,
           record_count - count(is_nationwide) AS bad_booleans,
           record_count - count(holiday_name) AS blank_names,
           record_count - count(region) AS blank_regions
    FROM holiday_tables LEFT JOIN holiday_normalize USING (file_id)
    WHERE missing = []
    GROUP BY file_id
)
SELECT file_id,
       CASE WHEN missing <> [] THEN 'missing_columns'
            WHEN record_count = 0 THEN 'no_rows'
            WHEN bad_dates > 0 THEN 'bad_date'
            WHEN bad_booleans > 0 THEN 'bad_boolean'
            WHEN blank_names > 0 THEN 'blank_name'
            WHEN blank_regions > 0 THEN 'blank_region'
            ELSE 'ok' END AS status,
       nullif(array_to_string(missing, ', '), '') AS missing_columns, counts.* EXCLUDE (file_id)
FROM holiday_tables LEFT JOIN counts USING (file_id)
