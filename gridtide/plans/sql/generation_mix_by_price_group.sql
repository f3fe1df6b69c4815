-- uses: priced_hours, series_values
WITH mix AS (
    SELECT region, year, if(price < 0, 'negative_price', 'non_negative_price') AS price_group,
           series_name, count(*) AS total_hours, sum(value)::DECIMAL(28, 6) AS generation_mwh,
           avg(value) AS avg_generation_mwh
    FROM series_values JOIN priced_hours USING (region, ts)
    WHERE resolution = 'hour' AND series_name IN (
        SELECT series_name FROM series_catalog WHERE category = 'actual_generation')
    GROUP BY ALL
)
SELECT *, generation_mwh / nullif(sum(generation_mwh) OVER whole, 0) AS mix_share
FROM mix
WINDOW whole AS (PARTITION BY region, year, price_group)
