-- uses: series_values
SELECT region, ts, berlin, year(berlin)::INT AS year, value AS price
FROM series_values
WHERE resolution = 'hour' AND series_name = 'day_ahead_price'
