WITH likeliest AS (
    SELECT zipcode, borough AS likely_borough,
           count(*) / sum(count(*)) OVER (PARTITION BY zipcode) AS share
    FROM fact_inspection JOIN dim_location USING (location_id)
    WHERE borough NOT IN ('Nan', 'Unknown', '0')
    GROUP BY zipcode, borough
    QUALIFY row_number() OVER (PARTITION BY zipcode ORDER BY count(*) DESC, borough) = 1
)
SELECT location_id, borough, zipcode,
       (SELECT count(*) FROM fact_inspection f WHERE f.location_id = l.location_id) AS facts,
       likely_borough, share
FROM dim_location l LEFT JOIN likeliest USING (zipcode)
WHERE borough IN ('Nan', 'Unknown', '0') AND zipcode <> '00000'
