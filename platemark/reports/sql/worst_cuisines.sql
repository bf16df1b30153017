-- uses: report_facts
SELECT category AS cuisine_type,
       (200 * sum(score) + sign(sum(score)) * count(score)) // (2 * count(score)) / 100
           AS average_inspection_score,
       count(*) AS total_inspections
FROM report_facts
WHERE name IS NOT NULL
GROUP BY category
HAVING count(*) > 50
ORDER BY average_inspection_score DESC NULLS FIRST, category NULLS LAST
LIMIT 10
