-- uses: dated_rows
SELECT inspection_month,
       count(*) FILTER (loaded = inspection_month) AS loaded_rows,
       count(*) FILTER (intended = inspection_month) AS intended_rows,
       count(*) FILTER (intended <> inspection_month) AS moved_in,
       count(*) FILTER (loaded <> inspection_month) AS moved_out
FROM (
    SELECT *, unnest(list_distinct([loaded, intended])) AS inspection_month
    FROM (
        SELECT strftime(day, '%Y-%m') AS loaded,
               strftime(if(inspection_date LIKE '%/%', coalesce(dmy, day), day), '%Y-%m')
                   AS intended
        FROM dated_rows
        WHERE day IS NOT NULL
    )
)
GROUP BY ALL
