-- uses: missing_tokens
SELECT raw_text,
       CASE WHEN raw_text IS NULL OR raw_text IN (FROM missing_tokens) THEN 'missing'
            WHEN points IS NULL OR points > 2147483647 THEN 'bad'
            WHEN points < 0 THEN 'negative' ELSE 'ok' END AS outcome,
       CASE WHEN points BETWEEN 0 AND 2147483647 THEN points::INTEGER ELSE 0 END AS score,
       raw_rows
FROM (
    SELECT score AS raw_text, count(*) AS raw_rows,
           CASE WHEN regexp_full_match(score, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN trunc(try_cast(score AS DOUBLE)) END AS points
    FROM raw_inspections
    GROUP BY score
)
