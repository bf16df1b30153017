-- uses: report_facts
SELECT category AS cuisine_type, count(*) AS total_inspections,
       count(*) FILTER (critical_flag = 'Critical') AS critical_violations,
       (20000 * critical_violations + count(*)) // (2 * count(*)) / 100
           AS critical_violation_rate_pct
FROM report_facts
WHERE name IS NOT NULL
GROUP BY category
HAVING count(*) > 100
ORDER BY critical_violation_rate_pct DESC, category NULLS LAST
LIMIT 10
