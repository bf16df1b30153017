-- uses: typed_rows
SELECT field, clean_value, count(*) AS raw_rows, count(DISTINCT coalesce(spelling, '')) AS spellings
FROM (
    SELECT unnest(['name', 'borough', 'category', 'zipcode']) AS field,
           unnest([t.name, t.borough, t.category, t.zipcode]) AS clean_value,
           unnest([b.name, b.borough, b.category, b.zipcode]) AS spelling
    FROM typed_rows t JOIN blanked_rows b USING (row_id)
)
GROUP BY ALL
