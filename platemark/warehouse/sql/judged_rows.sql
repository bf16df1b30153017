-- uses: typed_rows
-- Every typed row with what a row-by-row load would do with it.
SELECT * EXCLUDE (score_is_real, is_repeat),
       CASE WHEN length(rtrim(restaurant_id, ' ')) > 50 THEN 'restaurant_id'
            WHEN length(rtrim(name, ' ')) > 255 THEN 'name'
            WHEN length(rtrim(borough, ' ')) > 100 THEN 'borough'
            WHEN length(rtrim(zipcode, ' ')) > 20 THEN 'zipcode'
            WHEN length(rtrim(category, ' ')) > 255 THEN 'category'
            WHEN length(rtrim(grade, ' ')) > 10 THEN 'grade'
            WHEN length(rtrim(critical_flag, ' ')) > 50 THEN 'critical_flag' END AS overlong,
       CASE WHEN is_repeat THEN 'duplicate' WHEN inspection_date IS NULL THEN 'bad_date'
            WHEN restaurant_id IS NULL THEN 'missing_id' WHEN overlong IS NOT NULL THEN 'too_long'
            ELSE 'loaded' END AS outcome
FROM typed_rows
