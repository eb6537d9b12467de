-- uses: result_pages, listed_links
WITH paging AS (
    SELECT run_id, max(pages) AS expected_pages, list(page) AS taken
    FROM result_pages
    GROUP BY run_id
),
linked AS (
    SELECT run_id, count(*) AS links, count(DISTINCT url) AS distinct_links
    FROM listed_links
    WHERE capture_id IN (SELECT capture_id FROM result_pages)
    GROUP BY run_id
)
SELECT run_id,
    coalesce(len(taken), 0) AS captured_pages,
    expected_pages,
    len([p FOR p IN range(expected_pages) IF NOT list_contains(taken, p)]) AS missing_pages,
    coalesce(links, 0) AS links,
    coalesce(distinct_links, 0) AS distinct_links
FROM (SELECT DISTINCT run_id FROM api_search_pages)
LEFT JOIN paging USING (run_id)
LEFT JOIN linked USING (run_id)
