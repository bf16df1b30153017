SELECT table_name, column_name, total_rows, total_rows - filled AS null_rows,
       total_rows = filled AS passed
FROM (
    SELECT 'draft_restaurant' AS table_name, count(*) AS total_rows,
           unnest(['restaurant_id', 'name']) AS column_name,
           unnest([count(restaurant_id), count(name)]) AS filled
    FROM draft_restaurant
    UNION ALL
    SELECT 'draft_location', count(*), unnest(['location_id', 'borough']),
           unnest([count(location_id), count(borough)])
    FROM draft_location
    UNION ALL
    SELECT 'draft_fact', count(*),
           unnest(['inspection_id', 'restaurant_id', 'location_id', 'inspection_date']),
           unnest([count(inspection_id), count(restaurant_id), count(location_id),
                   count(inspection_date)])
    FROM draft_fact
)
