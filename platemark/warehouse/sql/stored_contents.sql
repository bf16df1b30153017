SELECT restaurant_id, borough, zipcode, inspection_date, score, grade, violation_description,
       critical_flag
FROM fact_inspection LEFT JOIN dim_location USING (location_id)
