-- uses: listed_links
SELECT capture_id, item_no, run_id, page, url, pages
FROM listed_links
