-- uses: landed_records
WITH per_file AS (
    SELECT file_id, batch_id, count(record_no) AS found,
           coalesce(max(len(fields)), 0) > 10 AS broken
    FROM landed_files LEFT JOIN landed_records USING (file_id, batch_id)
    GROUP BY ALL
)
SELECT batch_id, count(*) AS files, count(*) FILTER (broken) AS unreadable_files,
       count(*) FILTER (found = 0) AS empty_files, sum(if(broken, 0, found))::BIGINT AS records,
       CASE WHEN bool_or(broken) THEN 'unreadable' WHEN sum(found) = 0 THEN 'empty'
            ELSE 'ready' END AS status
FROM per_file
GROUP BY batch_id
