SELECT restaurant_id, date_trunc('week', inspection_date)::DATE AS week_start
FROM fact_inspection
WHERE critical_flag = 'Critical'
GROUP BY ALL
HAVING count(DISTINCT violation_description) >= 3
