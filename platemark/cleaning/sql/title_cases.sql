-- uses: blanked_rows
SELECT spelling,
       array_to_string(list_transform(
           regexp_extract_all(spelling, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
           lambda run: upper(run[1]) || lower(run[2:])), '') AS titled
FROM (SELECT DISTINCT unnest([name, borough, category]) AS spelling FROM blanked_rows)
