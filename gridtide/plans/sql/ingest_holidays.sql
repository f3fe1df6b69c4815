-- uses: holiday_normalize, holiday_file_validate
WITH loaded AS (
    SELECT * FROM holiday_normalize
    WHERE file_id IN (SELECT file_id FROM holiday_file_validate WHERE status = 'ok')
    QUALIFY row_number() OVER (PARTITION BY holiday_date, region, holiday_name
                               ORDER BY file_id DESC, record_index DESC) = 1
), held AS (
    FROM holidays QUALIFY id = min(id) OVER (PARTITION BY holiday_date, region, holiday_name)
)
SELECT holiday_date, region, holiday_name,
       if(file_id IS NULL, h.is_nationwide, l.is_nationwide) AS is_nationwide,
       if(file_id IS NULL, h.source, l.source) AS source,
       CASE WHEN h.id IS NULL THEN 'inserted' WHEN file_id IS NULL THEN 'kept' ELSE 'updated' END
           AS outcome
FROM held h FULL JOIN loaded l USING (holiday_date, region, holiday_name)
