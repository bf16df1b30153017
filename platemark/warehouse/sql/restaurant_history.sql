-- uses: clean_inspections
WITH said AS (
    SELECT restaurant_id, batch_id, arg_min(name, row_id) AS name,
           arg_min(category, row_id) AS category, count(*) AS records
    FROM clean_inspections
    WHERE restaurant_id IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT * FROM said
    WINDOW w AS (PARTITION BY restaurant_id ORDER BY batch_id)
    QUALIFY lag([name, category]) OVER w IS DISTINCT FROM [name, category]
), versions AS (
    SELECT restaurant_id, row_number() OVER w AS version, name, category, batch_id AS from_batch,
           lead(batch_id) OVER w AS to_batch
    FROM starts
    WINDOW w AS (PARTITION BY restaurant_id ORDER BY batch_id)
)
SELECT v.*, sum(records)::BIGINT AS records
FROM versions v JOIN said s USING (restaurant_id)
WHERE s.batch_id >= from_batch AND (to_batch IS NULL OR s.batch_id < to_batch)
GROUP BY ALL
