-- uses: dated_rows
SELECT r.inspection_date AS raw_text,
       CASE WHEN ymd IS NOT NULL THEN 'ymd' WHEN mdy IS NOT NULL THEN 'mdy'
            WHEN dmy IS NOT NULL THEN 'dmy' END AS reading,
       day AS parsed_date, day::VARCHAR AS iso_text, count(*) AS raw_rows
FROM raw_inspections r JOIN dated_rows USING (row_id)
GROUP BY ALL
