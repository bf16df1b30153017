-- uses: blanked_rows
SELECT * EXCLUDE (row_id, batch_id)
FROM blanked_rows
WHERE batch_id = (SELECT max(batch_id) FROM blanked_rows)
