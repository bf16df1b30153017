-- uses: report_facts=accepted_facts, cleanest_per_borough, riskiest_cuisines, critical_trend, worst_cuisines, monthly_volume, borough_scores
SELECT 'cleanest_per_borough' AS report, borough AS label_1, restaurant_name AS label_2,
       category AS label_3, total_inspections AS amount, avg_score AS measure
FROM cleanest_per_borough
UNION ALL
SELECT 'riskiest_cuisines', cuisine_type, NULL, NULL, critical_violations,
       critical_violation_rate_pct
FROM riskiest_cuisines
UNION ALL
SELECT 'critical_trend', printf('%04d-%02d', inspection_year, inspection_month), NULL, NULL,
       total_critical_violations, monthly_average_score
FROM critical_trend
UNION ALL
SELECT 'worst_cuisines', cuisine_type, NULL, NULL, total_inspections, average_inspection_score
FROM worst_cuisines
UNION ALL
SELECT 'monthly_volume', inspection_month, NULL, NULL, total_inspections, NULL FROM monthly_volume
UNION ALL
SELECT 'borough_scores', borough, NULL, NULL, unique_restaurants_inspected, average_score
FROM borough_scores
