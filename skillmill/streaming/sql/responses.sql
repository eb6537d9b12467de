-- Every captured response once, under the name of its table.
SELECT source, timezone('UTC', fetched_at) AS fetched_at, status
FROM (
    SELECT 'api_search_pages' AS source, capture_id, fetched_at, status FROM api_search_pages
    UNION
    SELECT 'api_vacancy_details', capture_id, fetched_at, status FROM api_vacancy_details
    UNION
    SELECT 'html_search_pages', capture_id, fetched_at, status FROM html_search_pages
    UNION
    SELECT 'html_vacancy_pages', capture_id, fetched_at, status FROM html_vacancy_pages
)
