SELECT category, violation_description, count(*) AS citations,
       count(DISTINCT restaurant_id) AS restaurants,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share,
       rank() OVER (PARTITION BY category ORDER BY count(*) DESC) AS violation_rank
FROM fact_inspection JOIN dim_restaurant USING (restaurant_id)
WHERE violation_description <> 'No violation recorded'
GROUP BY category, violation_description
QUALIFY violation_rank <= 3
