-- uses: row_sites
-- Compares all names of a zip code, from the first place at which they differ.
WITH names AS (
    SELECT zipcode, name, count(*) AS n FROM row_sites GROUP BY ALL
), pairs AS (
    SELECT zipcode, x.name AS a, y.name AS b, x.n AS rows_a, y.n AS rows_b,
           list_filter(range(1, length(x.name) + 2), lambda i: x.name[i] <> y.name[i])[1] AS d
    FROM names x JOIN names y USING (zipcode)
    WHERE x.name < y.name AND abs(length(x.name) - length(y.name)) <= 1
)
SELECT zipcode, a AS name_a, b AS name_b, rows_a, rows_b
FROM pairs
WHERE a[d + 1:] = b[d + 1:] OR a[d + 1:] = b[d:] OR a[d:] = b[d + 1:]
   OR (a[d] = b[d + 1] AND a[d + 1] = b[d] AND a[d + 2:] = b[d + 2:])
