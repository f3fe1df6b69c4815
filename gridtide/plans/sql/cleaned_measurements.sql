-- uses: stored
SELECT * FROM stored WHERE value IS NOT NULL
