-- Distinct API search captures that succeeded and hold a list of items.
SELECT capture_id, timezone('UTC', fetched_at) AS fetched_at, run_id, search_text, area, page,
    CASE WHEN json_type(document, '$.pages') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(document ->> '$.pages' AS INT) END AS pages,
    json_extract(document, '$.items[*]') AS items
FROM (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM api_search_pages
)
WHERE status = 200 AND json_type(document, '$.items') = 'ARRAY'
