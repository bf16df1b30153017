-- uses: inspection_visits
SELECT category, from_grade, to_grade, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY category, from_grade) AS share
FROM (
    SELECT restaurant_id, grade AS from_grade,
           lead(grade) OVER (PARTITION BY restaurant_id ORDER BY inspection_date) AS to_grade
    FROM inspection_visits
    WHERE grade IS NOT NULL
) JOIN dim_restaurant USING (restaurant_id)
WHERE to_grade IS NOT NULL
GROUP BY category, from_grade, to_grade
