-- uses: report_facts
SELECT grouping(borough, category, inspection_year)::INTEGER AS rolled_up,
       borough, category, inspection_year, count(*) AS total_inspections,
       count(*) FILTER (critical_flag = 'Critical') AS critical_violations,
       count(DISTINCT restaurant_id) AS restaurants,
       (200 * sum(score) + sign(sum(score)) * count(score)) // (2 * count(score)) / 100
           AS average_score
FROM (SELECT *, year(inspection_date) AS inspection_year FROM report_facts)
WHERE name IS NOT NULL AND borough IS NOT NULL
GROUP BY CUBE (borough, category, inspection_year)
HAVING count(*) > 0
