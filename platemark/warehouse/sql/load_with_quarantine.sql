-- uses: judged_rows
SELECT row_id, batch_id, outcome, CASE WHEN outcome = 'too_long' THEN overlong END AS field
FROM judged_rows
