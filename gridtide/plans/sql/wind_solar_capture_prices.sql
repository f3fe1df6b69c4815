-- uses: priced_hours, series_values
SELECT region, year, series_name, sum(value)::DECIMAL(28, 6) AS generation_mwh,
       coalesce(sum(value) FILTER (price < 0), 0)::DECIMAL(28, 6) AS negative_price_mwh,
       avg(price) AS avg_price,
       sum(price::DECIMAL(19, 6) * value) / nullif(sum(value), 0) AS capture_price
FROM series_values JOIN priced_hours USING (region, ts)
WHERE resolution = 'hour' AND series_name IN (
    'onshore_wind_generation', 'offshore_wind_generation', 'photovoltaics_generation')
GROUP BY ALL
