-- uses: judged_rows
SELECT * EXCLUDE (overlong, outcome)
FROM judged_rows
QUALIFY outcome = 'loaded'
    AND NOT bool_or(outcome IN ('missing_id', 'too_long')) OVER (PARTITION BY batch_id)
