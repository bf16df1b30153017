-- Every fact with its dimensions' attributes; a null name or borough means that it has no match.
SELECT *
FROM fact_inspection
LEFT JOIN dim_restaurant USING (restaurant_id)
LEFT JOIN dim_location USING (location_id)
