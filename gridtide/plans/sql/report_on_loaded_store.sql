-- uses: batch_inserts
WITH loaded AS (FROM measurements UNION ALL BY NAME FROM batch_inserts)
SELECT 'before' AS phase, * FROM ${yearly_figures}
UNION ALL
SELECT 'after', * FROM (WITH measurements AS (FROM loaded) FROM ${yearly_figures})
