-- uses: accepted_rows
SELECT strftime(inspection_date, '%Y-%m') AS inspection_month, count(*) AS total_inspections,
       count(*) FILTER (critical_flag = 'Critical') AS critical_violations,
       (200 * sum(score) + sign(sum(score)) * count(score)) // (2 * count(score)) / 100
           AS average_score,
       max(batch_id) AS last_batch
FROM (FROM fact_inspection UNION ALL BY NAME FROM accepted_rows)
GROUP BY ALL
