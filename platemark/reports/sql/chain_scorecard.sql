SELECT name, count(*) AS outlets, sum(facts)::BIGINT AS total_inspections,
       sum(points) / sum(scores) AS average_score,
       first(restaurant_id ORDER BY points / scores DESC, restaurant_id) FILTER (scores > 0)
           AS worst_restaurant_id,
       max(points / scores) AS worst_score
FROM (
    SELECT name, restaurant_id, count(*) AS facts, sum(score) AS points, count(score) AS scores
    FROM fact_inspection JOIN dim_restaurant USING (restaurant_id)
    WHERE name NOT IN ('Nan', 'Unknown')
    GROUP BY ALL
)
GROUP BY name
HAVING count(*) >= 2
