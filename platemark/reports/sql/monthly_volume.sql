-- uses: report_facts
SELECT strftime(inspection_date, '%Y-%m') AS inspection_month, count(*) AS total_inspections
FROM report_facts
GROUP BY ALL
