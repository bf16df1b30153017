-- uses: accepted_rows
SELECT restaurant_id, name, category
FROM accepted_rows
QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY batch_id DESC, row_id) = 1
