-- uses: typed_rows
SELECT * EXCLUDE (score_is_real, is_repeat)
FROM typed_rows
WHERE NOT is_repeat AND inspection_date IS NOT NULL
