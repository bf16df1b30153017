-- uses: typed_rows
SELECT category, count(*) AS records, count(*) FILTER (NOT score_is_real) AS filled,
       avg(score) AS mean_with_fill, avg(score) FILTER (score_is_real) AS mean_without_fill
FROM typed_rows
WHERE NOT is_repeat AND inspection_date IS NOT NULL
GROUP BY category
