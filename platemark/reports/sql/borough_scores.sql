-- uses: report_facts
SELECT borough,
       (200 * sum(score) + sign(sum(score)) * count(score)) // (2 * count(score)) / 100
           AS average_score,
       count(DISTINCT restaurant_id) AS unique_restaurants_inspected
FROM report_facts
WHERE borough IS NOT NULL
GROUP BY borough
