SELECT strftime(min(landed_at) OVER (PARTITION BY batch_id), '%Y%m%d_%H%M%S') AS stamp,
       nullif(COLUMNS(* EXCLUDE (row_id, batch_id, landed_at)), '')
FROM raw_inspections
