-- uses: month_hour_dense
SELECT region, month,
       n[1] AS hour_00, n[2] AS hour_01, n[3] AS hour_02, n[4] AS hour_03,
       n[5] AS hour_04, n[6] AS hour_05, n[7] AS hour_06, n[8] AS hour_07,
       n[9] AS hour_08, n[10] AS hour_09, n[11] AS hour_10, n[12] AS hour_11,
       n[13] AS hour_12, n[14] AS hour_13, n[15] AS hour_14, n[16] AS hour_15,
       n[17] AS hour_16, n[18] AS hour_17, n[19] AS hour_18, n[20] AS hour_19,
       n[21] AS hour_20, n[22] AS hour_21, n[23] AS hour_22, n[24] AS hour_23
FROM (
    SELECT region, month, list(negative_price_hours ORDER BY local_hour) AS n
    FROM month_hour_dense
    GROUP BY ALL
)
