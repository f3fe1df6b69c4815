-- uses: load_hours
WITH boxes AS (
    SELECT price_group, quantile_cont(residual::DECIMAL(24, 8), [0.25, 0.5, 0.75]) AS q
    FROM load_hours
    GROUP BY ALL
), fenced AS (
    SELECT *, residual BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM load_hours JOIN boxes USING (price_group)
)
SELECT price_group, count(*) AS total_hours, min(residual)::DOUBLE AS min_load,
       q[1]::DOUBLE AS q1, q[2]::DOUBLE AS median_load, q[3]::DOUBLE AS q3,
       max(residual)::DOUBLE AS max_load,
       (min(residual) FILTER (inside))::DOUBLE AS lower_whisker,
       (max(residual) FILTER (inside))::DOUBLE AS upper_whisker,
       count(*) FILTER (NOT inside) AS outlier_count
FROM fenced
GROUP BY price_group, q
