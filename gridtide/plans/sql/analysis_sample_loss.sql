-- uses: priced_hours
WITH known AS (
    SELECT region, ts, list(series_name) AS names FROM series_values WHERE resolution = 'hour'
    GROUP BY ALL
), hours AS (
    SELECT region, year, if(price < 0, 'negative_price', 'non_negative_price') AS price_group,
           NOT list_contains(names, 'forecasted_grid_load') AS no_load,
           NOT list_contains(names, 'forecasted_onshore_wind_generation') AS no_onshore,
           NOT list_contains(names, 'forecasted_offshore_wind_generation') AS no_offshore,
           NOT list_contains(names, 'forecasted_photovoltaics_generation') AS no_solar
    FROM priced_hours JOIN known USING (region, ts)
)
SELECT region, year, price_group, count(*) AS priced_hours,
       count(*) FILTER (no_load) AS without_load, count(*) FILTER (no_onshore) AS without_onshore,
       count(*) FILTER (no_offshore) AS without_offshore,
       count(*) FILTER (no_solar) AS without_solar,
       count(*) FILTER (no_load OR no_onshore OR no_offshore OR no_solar) AS lost_hours,
       100 * lost_hours / count(*) AS lost_share_pct
FROM hours
GROUP BY region, year, price_group
