-- uses: clean_inspections
SELECT * EXCLUDE (row_id, batch_id)
FROM clean_inspections
WHERE row_id IN (
    SELECT min(row_id) FROM blanked_rows
    GROUP BY restaurant_id, name, borough, zipcode, category, inspection_date, score, grade,
             violation_description, critical_flag
)
