-- uses: replace_staging
WITH filled AS (
    SELECT 'transformation' AS namespace, 'inspections_staging' AS table_name,
           count(*) AS total_rows,
           ['restaurant_id', 'name', 'borough', 'zipcode', 'category', 'inspection_date', 'score',
            'grade', 'violation_description', 'critical_flag'] AS names,
           [count(restaurant_id), count(name), count(borough), count(zipcode), count(category),
            count(inspection_date), count(score), count(grade), count(violation_description),
            count(critical_flag)] AS counts,
           []::VARCHAR[] AS kinds
    FROM replace_staging
    UNION ALL
    SELECT 'presentation', 'dim_restaurant', count(*), ['restaurant_id', 'name', 'category'],
           [count(restaurant_id), count(name), count(category)], []
    FROM dim_restaurant
    UNION ALL
    SELECT 'presentation', 'dim_location', count(*), ['location_id', 'borough', 'zipcode'],
           [count(location_id), count(borough), count(zipcode)], ['bigint']
    FROM dim_location
    UNION ALL
    SELECT 'presentation', 'fact_inspection', count(*),
           ['inspection_id', 'restaurant_id', 'location_id', 'inspection_date', 'score', 'grade',
            'violation_description', 'critical_flag'],
           [count(inspection_id), count(restaurant_id), count(location_id), count(inspection_date),
            count(score), count(grade), count(violation_description), count(critical_flag)],
           ['bigint', 'string', 'bigint', 'date', 'int']
    FROM fact_inspection
)
SELECT namespace, table_name, names[ordinal] AS column_name, ordinal::INTEGER AS ordinal,
       coalesce(kinds[ordinal], 'string') AS data_type, total_rows, counts[ordinal] AS filled_rows
FROM (SELECT *, generate_subscripts(names, 1) AS ordinal FROM filled)
