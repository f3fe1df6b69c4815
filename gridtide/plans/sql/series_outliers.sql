-- uses: cleaned_measurements
WITH judged AS (
    SELECT *, count(*) OVER peers AS n,
           quantile_cont(value::DECIMAL(24, 8), 0.25) OVER peers AS lower,
           quantile_cont(value::DECIMAL(24, 8), 0.75) OVER peers AS upper
    FROM cleaned_measurements
    WINDOW peers AS (
        PARTITION BY source_system, source_series_id, region, resolution,
                     hour(timezone('Europe/Berlin', timezone('UTC', observation_timestamp))))
)
SELECT id, region, series_name, observation_timestamp, value, lower::DOUBLE AS q1,
       upper::DOUBLE AS q3, if(value < lower, 'low', 'high') AS direction
FROM judged
WHERE n >= 20 AND value NOT BETWEEN lower - 3 * (upper - lower) AND upper + 3 * (upper - lower)
