-- uses: merged_restaurants
WITH gone_restaurants AS (
    SELECT restaurant_id FROM merged_restaurants SEMI JOIN removal_requests USING (restaurant_id)
), gone_locations AS (
    SELECT location_id FROM dim_location SEMI JOIN removal_requests USING (location_id)
), places AS (
    SELECT borough, zipcode, min(location_id) AS location_id FROM dim_location GROUP BY ALL
), remaining AS (
    SELECT *
    FROM (
        SELECT * FROM fact_inspection LEFT JOIN dim_location USING (location_id)
        UNION ALL BY NAME
        SELECT * EXCLUDE (row_id, batch_id, name, category)
        FROM accepted_rows LEFT JOIN places USING (borough, zipcode)
    )
    ANTI JOIN gone_restaurants USING (restaurant_id)
    ANTI JOIN gone_locations USING (location_id)
    LEFT JOIN merged_restaurants USING (restaurant_id)
), selectable AS (
    SELECT *, unnest(['year', 'restaurant', 'location', 'borough', 'category']) AS read_by,
           unnest([year(inspection_date)::TEXT, restaurant_id, location_id::TEXT, borough,
                   category]) AS compared
    FROM remaining
), wanted AS (
    SELECT read_by AS way, compared AS value FROM selectable
    WHERE inspection_id = (SELECT max(inspection_id) FROM remaining)
)
SELECT read_by, restaurant_id, name, category, borough, zipcode, inspection_date, score, grade,
       violation_description, critical_flag
FROM selectable JOIN wanted ON way = read_by AND value IS NOT DISTINCT FROM compared
