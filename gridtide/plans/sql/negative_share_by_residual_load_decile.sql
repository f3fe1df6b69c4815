-- uses: residual_load_deciles
SELECT residual_load_decile, count(*) AS total_hours,
       count(*) FILTER (day_ahead_price < 0) AS negative_price_hours,
       100 * negative_price_hours / total_hours AS negative_price_share_pct
FROM residual_load_deciles
GROUP BY residual_load_decile
