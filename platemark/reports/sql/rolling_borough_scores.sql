SELECT DISTINCT borough, inspection_date, count(*) OVER w AS total_inspections,
       avg(score) OVER w AS average_score,
       avg(if(critical_flag = 'Critical', 1, 0)) OVER w AS critical_share
FROM fact_inspection JOIN dim_location USING (location_id)
WINDOW w AS (PARTITION BY borough ORDER BY inspection_date RANGE INTERVAL 89 DAYS PRECEDING)
