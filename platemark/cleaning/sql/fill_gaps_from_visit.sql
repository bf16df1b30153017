-- uses: dated_rows
WITH cells AS (
    SELECT row_id, restaurant_id, day,
           unnest(['zipcode', 'category', 'score', 'grade']) AS field,
           unnest([zipcode, category, score, grade]) AS spelling
    FROM dated_rows
    WHERE restaurant_id IS NOT NULL AND day IS NOT NULL
), winners AS (
    SELECT restaurant_id, day, field, spelling AS filled_value, count(*) AS support
    FROM cells
    WHERE spelling IS NOT NULL
    GROUP BY restaurant_id, day, field, spelling
    QUALIFY row_number() OVER (
        PARTITION BY restaurant_id, day, field ORDER BY count(*) DESC, spelling) = 1
)
SELECT row_id, field, filled_value, coalesce(support, 0) AS support
FROM cells LEFT JOIN winners USING (restaurant_id, day, field)
WHERE spelling IS NULL
