WITH restaurants AS (
    SELECT restaurant_id, copies,
           CASE WHEN NOT sound THEN 'invalid'
                WHEN count(*) OVER (PARTITION BY sound, restaurant_id) > 1 THEN 'key_clash'
                ELSE 'published' END AS outcome
    FROM (
        SELECT *, count(*) AS copies,
               coalesce(length(rtrim(restaurant_id, ' ')) <= 50 AND length(rtrim(name, ' ')) <= 255
                        AND coalesce(length(rtrim(category, ' ')), 0) <= 255, false) AS sound
        FROM draft_restaurant GROUP BY ALL
    )
), locations AS (
    SELECT location_id, copies,
           CASE WHEN NOT sound THEN 'invalid'
                WHEN count(*) OVER (PARTITION BY sound, location_id) > 1
                  OR count(zipcode) OVER (PARTITION BY sound, borough, zipcode) > 1 THEN 'key_clash'
                ELSE 'published' END AS outcome
    FROM (
        SELECT *, count(*) AS copies,
               coalesce(location_id IS NOT NULL AND length(rtrim(borough, ' ')) <= 100
                        AND coalesce(length(rtrim(zipcode, ' ')), 0) <= 20, false) AS sound
        FROM draft_location GROUP BY ALL
    )
), facts AS (
    SELECT copies,
           CASE WHEN NOT sound THEN 'invalid'
                WHEN count(*) OVER (PARTITION BY sound, inspection_id) > 1 THEN 'key_clash'
                WHEN restaurant_id IN (SELECT restaurant_id FROM restaurants r
                                       WHERE r.outcome = 'published')
                 AND location_id IN (SELECT location_id FROM locations l
                                     WHERE l.outcome = 'published')
                THEN 'published' ELSE 'orphan' END AS outcome
    FROM (
        SELECT *, count(*) AS copies,
               coalesce(inspection_id IS NOT NULL AND location_id IS NOT NULL
                        AND inspection_date IS NOT NULL AND coalesce(score, 0) >= 0
                        AND length(rtrim(restaurant_id, ' ')) <= 50
                        AND coalesce(length(rtrim(grade, ' ')), 0) <= 10
                        AND coalesce(length(rtrim(critical_flag, ' ')), 0) <= 50, false) AS sound
        FROM draft_fact GROUP BY ALL
    )
), judged AS (
    SELECT 'draft_restaurant' AS table_name, outcome, copies FROM restaurants
    UNION ALL SELECT 'draft_location', outcome, copies FROM locations
    UNION ALL SELECT 'draft_fact', outcome, copies FROM facts
)
SELECT table_name, outcome, count(*) AS draft_rows FROM judged GROUP BY ALL
UNION ALL
SELECT table_name, 'repeat', sum(copies - 1)::BIGINT FROM judged WHERE copies > 1 GROUP BY ALL
