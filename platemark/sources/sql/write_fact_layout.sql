SELECT year(inspection_date) AS inspection_year, count(*) AS facts,
       count(DISTINCT restaurant_id) AS restaurants, count(DISTINCT location_id) AS locations,
       min(inspection_date) AS first_date, max(inspection_date) AS last_date,
       sum(score)::BIGINT AS score_sum
FROM fact_inspection
GROUP BY ALL
