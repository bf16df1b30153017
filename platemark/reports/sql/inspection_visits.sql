SELECT restaurant_id, inspection_date, count(*) AS records, max(score) AS score,
       max(grade) FILTER (grade IN ('A', 'B', 'C')) AS grade,
       count(DISTINCT cited) AS violations,
       count(DISTINCT cited) FILTER (critical_flag = 'Critical') AS critical_violations
FROM (SELECT *, nullif(violation_description, 'No violation recorded') AS cited
      FROM fact_inspection)
GROUP BY restaurant_id, inspection_date
