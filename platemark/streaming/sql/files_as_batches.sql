-- uses: read_landed_csv
SELECT record_no AS row_id, file_id AS batch_id, * EXCLUDE (file_id, record_no, batch_id)
FROM read_landed_csv
