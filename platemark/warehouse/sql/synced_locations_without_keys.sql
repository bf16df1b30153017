-- uses: clean_inspections
SELECT borough, zipcode, location_id IS NULL AS is_new, coalesce(clean_rows, 0) AS clean_rows
FROM (SELECT borough, zipcode, min(location_id) AS location_id FROM dim_location GROUP BY ALL)
FULL JOIN (SELECT borough, zipcode, count(*) AS clean_rows FROM clean_inspections GROUP BY ALL)
    USING (borough, zipcode)
