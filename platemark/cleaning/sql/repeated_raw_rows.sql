-- uses: blanked_rows
SELECT first(row_id ORDER BY batch_id, row_id) AS first_row_id, min(batch_id) AS first_batch_id,
       restaurant_id, count(*) AS copies, count(DISTINCT batch_id) AS batches
FROM blanked_rows
GROUP BY restaurant_id, name, borough, zipcode, category, inspection_date, score, grade,
         violation_description, critical_flag
HAVING count(*) > 1
