SELECT *, count(*) AS copies
FROM (
    SELECT 'restaurant_key' AS rule_name, restaurant_id AS key_1, NULL AS key_2
    FROM draft_restaurant
    UNION ALL SELECT 'location_key', location_id::VARCHAR, NULL FROM draft_location
    UNION ALL SELECT 'fact_key', inspection_id::VARCHAR, NULL FROM draft_fact
    UNION ALL SELECT 'unique_location', borough, zipcode
    FROM draft_location WHERE zipcode IS NOT NULL
)
WHERE key_1 IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
