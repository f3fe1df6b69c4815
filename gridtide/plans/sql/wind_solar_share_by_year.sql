-- uses: hourly_negative_price_features
WITH shares AS (
    SELECT region, year, unnest(['Solar share', 'Wind share']) AS generation_type,
           unnest([forecasted_solar_share_of_wind_solar, forecasted_wind_share_of_wind_solar])
               AS hourly
    FROM hourly_negative_price_features
)
SELECT region, year, generation_type, avg(hourly) AS share
FROM shares
WHERE hourly IS NOT NULL
GROUP BY ALL
