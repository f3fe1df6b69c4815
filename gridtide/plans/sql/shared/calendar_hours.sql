-- uses: priced_hours
SELECT *,
       CASE WHEN berlin::DATE IN (SELECT holiday_date FROM holidays
                                  WHERE is_nationwide AND region IN ('DE', 'LU')) THEN 'holiday'
            WHEN isodow(berlin) > 5 THEN 'weekend'
            ELSE 'weekday' END AS calendar_type
FROM priced_hours
