SELECT min(inspection_id) AS first_id, max(inspection_id) AS last_id, restaurant_id,
       inspection_date, count(*) AS copies
FROM fact_inspection
GROUP BY restaurant_id, location_id, inspection_date, score, grade, violation_description,
         critical_flag
HAVING count(*) > 1
