-- uses: blanked_rows
SELECT batch_id, field, sum(n)::BIGINT AS total_rows,
       sum(if(spelling IS NULL, n, 0))::BIGINT AS missing_rows, count(spelling) AS distinct_values,
       max(length(spelling))::INTEGER AS max_length,
       first(spelling ORDER BY n DESC, spelling) FILTER (spelling IS NOT NULL) AS top_value,
       max(n) FILTER (spelling IS NOT NULL) AS top_rows
FROM (
    SELECT batch_id, field, spelling, count(*) AS n
    FROM blanked_rows UNPIVOT INCLUDE NULLS (spelling FOR field IN (
        restaurant_id, name, borough, zipcode, category, inspection_date, score, grade,
        violation_description, critical_flag))
    GROUP BY ALL
)
GROUP BY ALL
