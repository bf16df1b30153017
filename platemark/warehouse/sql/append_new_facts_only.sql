-- uses: accepted_rows, stored_contents
SELECT first(row_id ORDER BY batch_id, row_id) AS row_id, min(batch_id) AS batch_id, restaurant_id,
       borough, zipcode, inspection_date, score, grade, violation_description, critical_flag
FROM accepted_rows a
WHERE NOT EXISTS (
    SELECT 1 FROM stored_contents s
    WHERE s.restaurant_id = a.restaurant_id AND s.borough = a.borough AND s.zipcode = a.zipcode
      AND s.inspection_date = a.inspection_date AND s.score = a.score AND s.grade = a.grade
      AND s.violation_description = a.violation_description
      AND s.critical_flag IS NOT DISTINCT FROM a.critical_flag
)
GROUP BY ALL
