-- uses: visit_violations
WITH cited AS (
    SELECT *, count(*) OVER (PARTITION BY violation_description) AS alone FROM visit_violations
)
SELECT a.violation_description AS violation_a, b.violation_description AS violation_b,
       count(*) AS visits,
       count(*) * (SELECT count(DISTINCT (restaurant_id, visit_no)) FROM cited)
           / (max(a.alone) * max(b.alone)) AS lift
FROM cited a JOIN cited b USING (restaurant_id, visit_no)
WHERE a.violation_description < b.violation_description
GROUP BY 1, 2
HAVING count(*) >= 5
