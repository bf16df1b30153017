-- uses: stored_contents, merged_restaurants
-- The star after a load, less the surrogate keys, whose values are not fixed.
SELECT restaurant_id, name, category, f.* EXCLUDE (restaurant_id)
FROM (
    SELECT * FROM stored_contents
    UNION ALL
    SELECT * EXCLUDE (row_id, batch_id, name, category) FROM accepted_rows
) f LEFT JOIN merged_restaurants USING (restaurant_id)
