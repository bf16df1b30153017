-- uses: dated_rows, title_cases
-- Every raw row with its clean values, and whether it repeats an earlier row of its batch.
SELECT row_id, batch_id, restaurant_id,
       coalesce(n.titled, 'Nan') AS name,
       coalesce(b.titled, 'Nan') AS borough,
       replace(coalesce(zipcode, '00000'), '.0', '') AS zipcode,
       CASE WHEN c.titled NOT IN ('Nan', 'None') THEN c.titled ELSE 'Unknown' END AS category,
       day AS inspection_date,
       CASE WHEN points BETWEEN 0 AND 2147483647 THEN points::INTEGER ELSE 0 END AS score,
       coalesce(grade, 'N/A') AS grade,
       coalesce(violation_description, 'No violation recorded') AS violation_description,
       critical_flag,
       coalesce(points BETWEEN 0 AND 2147483647, false) AS score_is_real,
       is_repeat
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(score, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN trunc(try_cast(score AS DOUBLE)) END AS points,
           row_id > min(row_id) OVER (
               PARTITION BY batch_id, restaurant_id, name, borough, zipcode, category,
                            inspection_date, score, grade, violation_description, critical_flag
           ) AS is_repeat
    FROM dated_rows
) r
LEFT JOIN title_cases n ON n.spelling = r.name
LEFT JOIN title_cases b ON b.spelling = r.borough
LEFT JOIN title_cases c ON c.spelling = r.category
