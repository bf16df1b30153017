-- uses: accepted_facts
SELECT restaurant_id, name, category, count(*) AS facts,
       count(DISTINCT (borough, zipcode)) AS locations, sum(score)::BIGINT AS score_sum,
       max(inspection_date) AS last_date
FROM accepted_facts
GROUP BY ALL
