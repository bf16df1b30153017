WITH months AS (
    SELECT year(inspection_date) AS inspection_year, month(inspection_date) AS inspection_month,
           count(*) FILTER (critical_flag = 'Critical') AS critical_violations
    FROM fact_inspection
    GROUP BY ALL
)
SELECT m.*, p.critical_violations AS previous_year,
       100 * (m.critical_violations - previous_year) / nullif(previous_year, 0) AS change_pct
FROM months m
LEFT JOIN months p
    ON p.inspection_year = m.inspection_year - 1 AND p.inspection_month = m.inspection_month
