-- uses: dated_rows
WITH named AS (
    SELECT *, coalesce(inspection_date LIKE '%/%' AND mdy <> dmy, false) AS in_doubt
    FROM dated_rows
    WHERE restaurant_id IS NOT NULL
), certain AS (
    SELECT restaurant_id AS owner, day FROM named WHERE NOT in_doubt
), doubtful AS (
    SELECT restaurant_id, inspection_date AS raw_text, count(*) AS raw_rows,
           mdy AS month_first, dmy AS day_first
    FROM named
    WHERE in_doubt
    GROUP BY ALL
), weighed AS (
    SELECT *,
           (SELECT count(*) FROM certain WHERE owner = restaurant_id AND day = month_first)
               AS month_first_support,
           (SELECT count(*) FROM certain WHERE owner = restaurant_id AND day = day_first)
               AS day_first_support
    FROM doubtful
)
SELECT *,
       CASE WHEN day_first_support > 0 AND month_first_support = 0 THEN day_first
            WHEN day_first_support = 0 AND month_first_support > 0 THEN month_first
       END AS resolved_date
FROM weighed
