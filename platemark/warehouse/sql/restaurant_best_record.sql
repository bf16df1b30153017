-- uses: clean_inspections
WITH votes AS (
    SELECT restaurant_id, field, choice,
           row_number() OVER (
               PARTITION BY restaurant_id, field ORDER BY count(*) DESC, max(batch_id) DESC, choice
           ) AS place
    FROM (
        SELECT restaurant_id, batch_id, unnest(['name', 'category', 'borough', 'zipcode']) AS field,
               unnest([name, category, borough, zipcode]) AS choice
        FROM clean_inspections
    )
    WHERE choice NOT IN ('Nan', 'Unknown', 'General', '00000')
    GROUP BY restaurant_id, field, choice
)
SELECT restaurant_id,
       max(choice) FILTER (field = 'name' AND place = 1) AS name,
       max(choice) FILTER (field = 'category' AND place = 1) AS category,
       max(choice) FILTER (field = 'borough' AND place = 1) AS borough,
       max(choice) FILTER (field = 'zipcode' AND place = 1) AS zipcode,
       records, coalesce(max(place) > 1, false) AS in_conflict
FROM (SELECT restaurant_id, count(*) AS records FROM clean_inspections GROUP BY ALL)
LEFT JOIN votes USING (restaurant_id)
WHERE restaurant_id IS NOT NULL
GROUP BY ALL
