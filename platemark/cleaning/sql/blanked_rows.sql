-- uses: missing_tokens
SELECT row_id, batch_id,
       CASE WHEN NOT list_contains((SELECT list(token) FROM missing_tokens),
                                   COLUMNS(* EXCLUDE (row_id, batch_id, landed_at)))
            THEN COLUMNS(* EXCLUDE (row_id, batch_id, landed_at)) END
FROM raw_inspections
