-- uses: listed_links, result_pages, latest_details
SELECT run_id, item_no, url, company_name, position, job_description, key_skills
FROM listed_links JOIN latest_details USING (url)
WHERE reason IS NULL AND capture_id IN (SELECT capture_id FROM result_pages WHERE page = 0)
