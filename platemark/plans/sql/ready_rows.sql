-- uses: read_landed_csv, check_landed_batches
SELECT row_number() OVER (ORDER BY file_id, record_no) AS row_id, * EXCLUDE (file_id, record_no)
FROM read_landed_csv
WHERE batch_id IN (SELECT batch_id FROM check_landed_batches WHERE status = 'ready')
