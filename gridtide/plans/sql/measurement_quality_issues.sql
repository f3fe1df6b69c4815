-- uses: stored
WITH checked AS (SELECT * FROM stored WHERE series_name <> 'nuclear_generation')
SELECT *, 'missing_value' AS quality_issue FROM checked WHERE value IS NULL
UNION ALL
SELECT *, 'negative_generation' FROM checked WHERE value < 0 AND suffix(series_name, 'generation')
UNION ALL
SELECT *, 'negative_load' FROM checked WHERE value < 0 AND series_name = 'grid_load'
