SELECT DISTINCT restaurant_id, inspection_date, violation_description,
       dense_rank() OVER (PARTITION BY restaurant_id ORDER BY inspection_date) AS visit_no
FROM fact_inspection
QUALIFY violation_description <> 'No violation recorded'
