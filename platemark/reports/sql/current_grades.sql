WITH graded AS (
    SELECT restaurant_id, grade, inspection_date AS graded_on
    FROM fact_inspection
    WHERE grade IN ('A', 'B', 'C')
    QUALIFY row_number() OVER (
        PARTITION BY restaurant_id ORDER BY inspection_date DESC, inspection_id DESC) = 1
), seen AS (
    SELECT restaurant_id, max(inspection_date) AS last_inspected FROM fact_inspection GROUP BY ALL
)
SELECT restaurant_id, name, grade, graded_on, last_inspected,
       ((SELECT max(inspection_date) FROM fact_inspection) - last_inspected)::INTEGER AS days_since
FROM dim_restaurant LEFT JOIN graded USING (restaurant_id) LEFT JOIN seen USING (restaurant_id)
