-- uses: blanked_rows=files_as_batches, merged_restaurants
SELECT r.*, count(is_new) AS facts, count(*) FILTER (is_new) AS new_facts
FROM merged_restaurants r
LEFT JOIN (
    SELECT restaurant_id, false AS is_new FROM fact_inspection
    UNION ALL
    SELECT restaurant_id, true FROM accepted_rows
) USING (restaurant_id)
GROUP BY ALL
