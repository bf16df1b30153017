-- uses: accepted_restaurants
-- The rows of the accepted batches, under their restaurant's final name and category.
SELECT a.* EXCLUDE (row_id) REPLACE (r.name AS name, r.category AS category)
FROM accepted_rows a JOIN accepted_restaurants r ON r.restaurant_id = a.restaurant_id
