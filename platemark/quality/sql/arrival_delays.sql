-- uses: dated_rows
SELECT batch_id, months_late, count(*) AS raw_rows,
       CASE WHEN months_late IS NOT NULL THEN running END AS share_so_far
FROM (
    SELECT *,
           cume_dist() OVER (PARTITION BY batch_id, visited IS NULL ORDER BY months_late) AS running
    FROM (
        SELECT batch_id, landed_at::DATE AS landed_on,
               list_filter(if(d.inspection_date LIKE '%/%', [dmy, mdy], [ymd, mdy, dmy]),
                           lambda reading: reading <= landed_at::DATE)[1] AS visited,
               date_diff('month', visited, landed_on)::INTEGER AS months_late
        FROM dated_rows d JOIN raw_inspections USING (batch_id, row_id)
        WHERE day <> DATE '1900-01-01'
    )
)
GROUP BY ALL
