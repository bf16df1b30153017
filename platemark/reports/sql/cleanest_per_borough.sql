-- uses: report_facts
SELECT borough, name AS restaurant_name, category,
       (200 * sum(score) + sign(sum(score)) * count(score)) // (2 * count(score)) / 100
           AS avg_score,
       count(*) AS total_inspections,
       rank() OVER (PARTITION BY borough ORDER BY sum(score) / count(score) NULLS LAST)
           AS safety_rank
FROM report_facts
WHERE name IS NOT NULL AND borough IS NOT NULL
GROUP BY borough, name, category
HAVING count(*) >= 3
QUALIFY safety_rank <= 3
