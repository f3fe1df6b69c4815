-- uses: priced_hours, borders
SELECT here AS region_a, there AS region_b, a.year, count(*) AS shared_hours,
       count(*) FILTER (greatest(a.price, b.price) < 0) AS both_negative_hours,
       count(*) FILTER (least(a.price, b.price) < 0) AS either_negative_hours,
       avg(abs(a.price::DECIMAL(20, 6) - b.price)) AS avg_abs_spread
FROM borders
JOIN priced_hours a ON a.region = here
JOIN priced_hours b ON b.region = there AND b.ts = a.ts
WHERE here < there
GROUP BY ALL
