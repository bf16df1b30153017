SELECT inspection_id, restaurant_id, name, category, location_id, borough, zipcode,
       inspection_date, score, grade, violation_description, critical_flag
FROM fact_inspection JOIN dim_restaurant USING (restaurant_id) JOIN dim_location USING (location_id)
