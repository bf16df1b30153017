-- uses: visit_violations
SELECT v.restaurant_id, v.violation_description, count(*) AS cited_visits,
       count(p.visit_no) AS recurrences,
       max(v.inspection_date) FILTER (p.visit_no IS NOT NULL) AS last_recurrence
FROM visit_violations v
LEFT JOIN visit_violations p
    ON p.restaurant_id = v.restaurant_id AND p.visit_no = v.visit_no - 1
   AND p.violation_description = v.violation_description
GROUP BY ALL
HAVING recurrences > 0
