-- uses: view_rows
SELECT view_name, region, count(*) AS row_count FROM view_rows GROUP BY ALL
