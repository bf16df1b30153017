-- uses: clean_inspections
WITH winners AS (
    SELECT restaurant_id, name, category FROM clean_inspections
    WHERE restaurant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY batch_id DESC, row_id) = 1
)
SELECT restaurant_id, coalesce(w.name, d.name) AS name,
       coalesce(w.category, d.category) AS category,
       CASE WHEN d.name IS NULL THEN 'inserted' WHEN w.name IS NULL THEN 'untouched'
            WHEN w.name = d.name AND w.category = d.category THEN 'unchanged'
            ELSE 'updated' END AS action
FROM dim_restaurant d FULL JOIN winners w USING (restaurant_id)
