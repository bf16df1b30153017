-- uses: typed_rows
WITH cells AS (
    SELECT batch_id, unnest(['borough', 'category', 'grade', 'critical_flag']) AS field,
           unnest([borough, category, grade, coalesce(critical_flag, '')]) AS clean_value
    FROM typed_rows
), per_batch AS (
    SELECT batch_id, field, clean_value, count(*)::HUGEINT AS seen,
           sum(count(*)) OVER (PARTITION BY batch_id, field) AS batch_rows
    FROM cells
    GROUP BY batch_id, field, clean_value
), compared AS (
    SELECT *, sum(seen) OVER (PARTITION BY field) AS all_rows,
           sum(seen) OVER (PARTITION BY field, clean_value) AS usual
    FROM per_batch
), surpluses AS (
    SELECT *, greatest(seen * all_rows - usual * batch_rows, 0) AS surplus FROM compared
)
SELECT batch_id, field, sum(surplus) / (batch_rows * all_rows) AS drift,
       first(clean_value ORDER BY surplus DESC, clean_value) FILTER (surplus > 0) AS swollen_value
FROM surpluses
GROUP BY batch_id, field, batch_rows, all_rows
