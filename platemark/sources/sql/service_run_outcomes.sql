-- uses: reached_pages
SELECT *
FROM (
    SELECT run_id, count(*) AS requests, count(*) - count(DISTINCT page_offset) AS retries
    FROM api_pages
    GROUP BY run_id
) JOIN (
    SELECT run_id, count(*) FILTER (len(items) > 0) AS pages,
           coalesce(sum(len(items)), 0)::BIGINT AS records,
           CASE sign(last(len(items) ORDER BY page_offset))
               WHEN 1 THEN 'last_request' WHEN 0 THEN 'empty_page' ELSE 'failed_page'
           END AS ended_by,
           max(page_offset) AS last_offset
    FROM reached_pages
    GROUP BY run_id
) USING (run_id)
