-- uses: report_facts
SELECT year(inspection_date) AS inspection_year, month(inspection_date) AS inspection_month,
       count(*) AS total_critical_violations,
       (200 * sum(score) + sign(sum(score)) * count(score)) // (2 * count(score)) / 100
           AS monthly_average_score
FROM report_facts
WHERE critical_flag = 'Critical'
GROUP BY ALL
