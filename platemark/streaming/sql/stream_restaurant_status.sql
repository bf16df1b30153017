SELECT restaurant_id, last_date, max(score) FILTER (inspection_date = last_date) AS last_score,
       count(*) FILTER (inspection_date = last_date AND critical_flag = 'Critical')
           AS last_critical,
       count(*) AS total_inspections
FROM (
    SELECT *, max(inspection_date) OVER (PARTITION BY restaurant_id) AS last_date
    FROM fact_inspection
)
GROUP BY ALL
