-- uses: inspection_visits
SELECT inspection_year, grade, count(*) AS pairs, avg(gap) AS mean_days,
       median(gap)::DOUBLE AS median_days, avg(change) AS mean_score_change
FROM (
    SELECT year(inspection_date) AS inspection_year, coalesce(grade, 'N/A') AS grade,
           lead(inspection_date) OVER w - inspection_date AS gap,
           lead(score::BIGINT) OVER w - score AS change
    FROM inspection_visits
    WHERE inspection_date <> DATE '1900-01-01'
    WINDOW w AS (PARTITION BY restaurant_id ORDER BY inspection_date)
)
WHERE gap IS NOT NULL
GROUP BY ALL
