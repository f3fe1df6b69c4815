-- Each file as a list of rows of cells.
SELECT file_id,
       [[if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)
         FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)]
        FOR line IN regexp_extract_all(coalesce(body, ''), '(?:"[^"]*"|[^"\r\n])+')] AS lines,
       coalesce(lines[1], []) AS header,
       [name FOR name IN ['holiday_date', 'holiday_name', 'is_nationwide', 'region', 'source']
        IF NOT list_contains(header, name)] AS missing
FROM holiday_files
