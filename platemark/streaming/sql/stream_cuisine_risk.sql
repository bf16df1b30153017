SELECT borough, category AS cuisine_type, count(*) AS total_inspections,
       count(*) FILTER (critical_flag = 'Critical') AS critical_violations,
       (20000 * critical_violations + count(*)) // (2 * count(*)) / 100
           AS critical_violation_rate_pct
FROM fact_inspection JOIN dim_restaurant USING (restaurant_id) JOIN dim_location USING (location_id)
GROUP BY borough, category
