-- uses: reached_pages
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY page_offset, place) AS record_no,
       item ->> 'camis' AS camis, item ->> 'dba' AS dba, item ->> 'boro' AS boro,
       item ->> 'zipcode' AS zipcode, item ->> 'cuisine_description' AS cuisine_description,
       item ->> 'inspection_date' AS inspection_date, item ->> 'score' AS score,
       item ->> 'grade' AS grade, item ->> 'violation_description' AS violation_description,
       item ->> 'critical_flag' AS critical_flag
FROM (
    SELECT run_id, page_offset, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM reached_pages
)
