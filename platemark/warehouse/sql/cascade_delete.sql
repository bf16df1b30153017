WITH gone_restaurants AS (
    SELECT restaurant_id FROM dim_restaurant SEMI JOIN removal_requests USING (restaurant_id)
), gone_locations AS (
    SELECT location_id FROM dim_location SEMI JOIN removal_requests USING (location_id)
)
SELECT 'dim_restaurant' AS table_name, restaurant_id AS row_key
FROM dim_restaurant WHERE restaurant_id NOT IN (FROM gone_restaurants)
UNION ALL
SELECT 'dim_location', location_id::VARCHAR
FROM dim_location WHERE location_id NOT IN (FROM gone_locations)
UNION ALL
SELECT 'fact_inspection', inspection_id::VARCHAR
FROM fact_inspection
WHERE restaurant_id NOT IN (FROM gone_restaurants) AND location_id NOT IN (FROM gone_locations)
