-- uses: monthly_volume, critical_trend
SELECT v.*, coalesce(total_critical_violations, 0) AS total_critical_violations,
       monthly_average_score AS critical_average_score
FROM monthly_volume v
LEFT JOIN critical_trend t
    ON v.inspection_month = printf('%04d-%02d', t.inspection_year, t.inspection_month)
