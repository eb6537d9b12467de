-- uses: listed_links, result_pages, latest_details
WITH RECURSIVE visits AS (
    SELECT capture_id, run_id, row_number() OVER (PARTITION BY run_id ORDER BY page) AS visit
    FROM result_pages
),
good_links AS (
    SELECT *
    FROM (
        SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY item_no) AS place
        FROM listed_links
    )
    JOIN visits USING (capture_id, run_id)
    JOIN latest_details USING (url)
    WHERE reason IS NULL
),
progress AS (
    SELECT run_id, visit, 0::BIGINT AS kept FROM visits WHERE visit = 1
    UNION ALL
    SELECT p.run_id, p.visit + 1, p.kept + (
        SELECT count(*) FROM good_links g
        WHERE g.run_id = p.run_id AND g.visit = p.visit AND g.place <= 140 - p.kept
    )
    FROM progress p JOIN visits v ON v.run_id = p.run_id AND v.visit = p.visit + 1
)
SELECT run_id, page, item_no, url, company_name, position, job_description, key_skills
FROM good_links JOIN progress USING (run_id, visit)
WHERE place <= 140 - kept
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY page, item_no) <= 100
