SELECT inspection_id, restaurant_id, inspection_date, score FROM draft_fact WHERE score < 0
