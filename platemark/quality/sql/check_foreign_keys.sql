SELECT *, count(*) AS facts
FROM (
    SELECT 'fk_restaurant' AS rule_name, restaurant_id AS missing_key
    FROM draft_fact ANTI JOIN draft_restaurant USING (restaurant_id)
    UNION ALL
    SELECT 'fk_location', location_id::VARCHAR
    FROM draft_fact ANTI JOIN draft_location USING (location_id)
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
