WITH at_source AS (
    SELECT camis AS restaurant_id, try_cast(inspection_date[:10] AS DATE) AS inspection_date,
           count(*) AS n
    FROM api_records
    WHERE camis IS NOT NULL AND regexp_matches(inspection_date, '^\d{4}-\d\d-\d\d')
      AND inspection_date NOT LIKE '0000%'
    GROUP BY 1, 2
), in_warehouse AS (
    SELECT restaurant_id, inspection_date, count(*) AS n FROM fact_inspection GROUP BY ALL
)
SELECT restaurant_id, inspection_date, coalesce(s.n, 0) AS source_records,
       coalesce(w.n, 0) AS facts,
       CASE WHEN w.n IS NULL THEN 'not_loaded' WHEN s.n IS NULL THEN 'not_in_source'
            WHEN w.n < s.n THEN 'fewer_loaded' ELSE 'more_loaded' END AS status
FROM at_source s FULL JOIN in_warehouse w USING (restaurant_id, inspection_date)
WHERE inspection_date IS NOT NULL AND s.n IS DISTINCT FROM w.n
