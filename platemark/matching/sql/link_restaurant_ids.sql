-- uses: row_sites
WITH RECURSIVE permits AS (
    SELECT DISTINCT * FROM row_sites WHERE restaurant_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.restaurant_id AS here, b.restaurant_id AS there
    FROM permits a JOIN permits b USING (name, zipcode)
    WHERE name <> 'unknown'
), reach(restaurant_id, other) AS (
    SELECT restaurant_id, restaurant_id FROM permits
    UNION
    SELECT restaurant_id, there FROM reach JOIN links ON other = here
)
SELECT restaurant_id, min(other) AS business_id, count(*) AS members FROM reach GROUP BY ALL
