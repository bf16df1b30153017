-- Each run's standing pages up to its first empty or failed one; a failed page has null items.
WITH standing AS (
    SELECT run_id, page_offset,
           CASE WHEN http_status = 200 AND json_valid(body) THEN
               CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS found
    FROM api_pages
    QUALIFY request_id = max(request_id) OVER (PARTITION BY run_id, page_offset)
), judged AS (
    SELECT run_id, page_offset,
           CASE WHEN len(list_filter(found, lambda item: json_type(item) = 'OBJECT')) = len(found)
                THEN found END AS items
    FROM standing
)
SELECT * FROM judged
QUALIFY count(*) FILTER (coalesce(len(items), 0) = 0) OVER (
    PARTITION BY run_id ORDER BY page_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
