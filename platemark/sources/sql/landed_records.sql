-- uses: missing_tokens
-- Each record after a file's header, as a list of its fields. A token is a field and its ending.
WITH tokens AS (
    SELECT file_id, batch_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (
        SELECT file_id, batch_id,
               regexp_extract_all(content || chr(10), '(?:"[^"]*")*[^,\n]*[,\n]') AS found
        FROM landed_files
    )
), cells AS (
    SELECT file_id, batch_id, place, regexp_replace(token, '(,|\r?\n)$', '') AS cell,
           if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell) AS unquoted,
           count(*) FILTER (token NOT LIKE '%,') OVER (
               PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line
    FROM tokens
)
SELECT file_id, batch_id,
       row_number() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
       list(if(unquoted IN (FROM missing_tokens), NULL, unquoted) ORDER BY place) AS fields
FROM cells
GROUP BY file_id, batch_id, line
HAVING count(*) > 1 OR max(cell) <> ''
QUALIFY record_no > 0
