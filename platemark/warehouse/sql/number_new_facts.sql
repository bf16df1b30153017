-- uses: clean_inspections
SELECT row_id, batch_id,
       (SELECT coalesce(max(inspection_id), 0) FROM fact_inspection)
           + row_number() OVER (ORDER BY batch_id, row_id) AS inspection_id
FROM clean_inspections
