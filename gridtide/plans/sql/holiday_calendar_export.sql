-- Easter by the anonymous Gregorian algorithm, as a check on the library's different one.
WITH years AS (
    SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c,
           (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
           (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
           make_date(y, 3, 22) + (h + l - 7 * ((a + 11 * h + 22 * l) // 451))::INT AS easter
    FROM range(2020, 2027) t(y)
), dated AS (
    SELECT region, holiday_name,
           if(easter_offset IS NULL, try(make_date(y, rule_month, rule_day)),
              easter + easter_offset) AS holiday_date
    FROM holiday_rules JOIN years ON y BETWEEN coalesce(first_year, y) AND coalesce(last_year, y)
)
SELECT holiday_date, array_to_string(list_sort(list(DISTINCT holiday_name)), '; ') AS holiday_name,
       region, true AS is_nationwide, 'holiday_rules' AS source
FROM dated
WHERE holiday_date IS NOT NULL
GROUP BY holiday_date, region
