-- uses: judged_rows
SELECT *, if(accepted, rows_kept, 0) AS facts_loaded
FROM (
    SELECT batch_id, count(*) AS rows_read,
           count(*) FILTER (outcome = 'duplicate') AS duplicates_removed,
           count(*) FILTER (outcome = 'bad_date') AS dates_dropped,
           count(*) FILTER (kept) AS rows_kept,
           count(DISTINCT restaurant_id) FILTER (kept) AS restaurants,
           count(DISTINCT (borough, zipcode)) FILTER (kept) AS locations,
           bool_and(outcome = 'loaded' OR NOT kept) AS accepted
    FROM (SELECT *, outcome NOT IN ('duplicate', 'bad_date') AS kept FROM judged_rows)
    GROUP BY batch_id
)
