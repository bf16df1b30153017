-- uses: blanked_rows=ready_rows, accepted_facts
-- The facts that the landed files add, less the surrogate keys, whose values are not fixed.
SELECT batch_id, restaurant_id, name, category, borough, zipcode, inspection_date, score, grade,
       violation_description, critical_flag
FROM accepted_facts
