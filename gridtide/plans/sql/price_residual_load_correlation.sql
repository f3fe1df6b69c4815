-- uses: load_hours
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY region, year ORDER BY price) AS by_price,
           row_number() OVER (PARTITION BY region, year ORDER BY residual) AS by_load
    FROM load_hours
), ranked AS (
    SELECT *, avg(by_price) OVER (PARTITION BY region, year, price) AS price_rank,
           avg(by_load) OVER (PARTITION BY region, year, residual) AS load_rank
    FROM placed
)
SELECT region, year, count(*) AS total_hours, nullif(corr(price, residual), 'NaN') AS pearson,
       nullif(corr(price_rank, load_rank), 'NaN') AS spearman
FROM ranked
GROUP BY ALL
