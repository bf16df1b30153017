SELECT restaurant_id, min(inspection_date) AS first_date, max(inspection_date) AS last_date,
       count(*) AS visits, min(from_end) = 1 AS ongoing
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY restaurant_id ORDER BY inspection_date DESC) AS from_end,
           row_number() OVER (PARTITION BY restaurant_id, critical ORDER BY inspection_date)
               AS place
    FROM (
        SELECT restaurant_id, inspection_date, bool_or(critical_flag = 'Critical') AS critical
        FROM fact_inspection
        GROUP BY ALL
    )
)
WHERE critical
GROUP BY restaurant_id, from_end + place
HAVING count(*) >= 3
