-- uses: blanked_rows
-- Every row with each reading of its date that gives a real day.
SELECT *, coalesce(ymd, mdy, dmy) AS day
FROM (
    SELECT *,
           CASE WHEN year_first THEN
               try_strptime(split_part(inspection_date, 'T', 1), '%Y-%m-%d')::DATE END AS ymd,
           CASE WHEN year_last THEN
               try_strptime(replace(inspection_date, '/', '-'), '%m-%d-%Y')::DATE END AS mdy,
           CASE WHEN year_last THEN
               try_strptime(replace(inspection_date, '/', '-'), '%d-%m-%Y')::DATE END AS dmy
    FROM (
        SELECT *,
               inspection_date NOT LIKE '0000%' AND regexp_full_match(inspection_date,
                   '\d{4}-\d\d?-\d\d?(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3})?') AS year_first,
               inspection_date NOT LIKE '%0000' AND regexp_full_match(inspection_date,
                   '\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}') AS year_last
        FROM blanked_rows
    )
)
