-- uses: landed_records
SELECT file_id, record_no, batch_id, fields[1] AS restaurant_id, fields[2] AS name,
       fields[3] AS borough, fields[4] AS zipcode, fields[5] AS category,
       fields[6] AS inspection_date, fields[7] AS score, fields[8] AS grade,
       fields[9] AS violation_description, fields[10] AS critical_flag
FROM landed_records
QUALIFY max(len(fields)) OVER (PARTITION BY file_id) <= 10
