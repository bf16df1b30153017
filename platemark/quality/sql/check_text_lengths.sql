SELECT table_name, column_name, row_key, length(rtrim(cell, ' '))::INTEGER AS text_length,
       max_length
FROM (
    SELECT 'draft_restaurant' AS table_name, restaurant_id AS row_key,
           unnest(['restaurant_id', 'name', 'category']) AS column_name,
           unnest([restaurant_id, name, category]) AS cell, unnest([50, 255, 255]) AS max_length
    FROM draft_restaurant
    UNION ALL
    SELECT 'draft_location', location_id::VARCHAR, unnest(['borough', 'zipcode']),
           unnest([borough, zipcode]), unnest([100, 20])
    FROM draft_location
    UNION ALL
    SELECT 'draft_fact', inspection_id::VARCHAR,
           unnest(['restaurant_id', 'grade', 'critical_flag']),
           unnest([restaurant_id, grade, critical_flag]), unnest([50, 10, 50])
    FROM draft_fact
)
WHERE text_length > max_length
