-- uses: usable_searches, listed_links, latest_details
WITH judged AS (
    SELECT capture_id, item_no, l.url,
        d.url IS NULL OR coalesce(reason <> 'empty_skills', false) AS bad,
        d.url IS NOT NULL AND reason IS NULL AS accepted
    FROM listed_links l LEFT JOIN latest_details d ON d.url = l.url
)
SELECT capture_id,
    count(url) AS links,
    count(*) FILTER (bad) AS bad_links,
    arg_min(url, item_no) FILTER (bad) AS first_bad_url,
    CASE WHEN links = 0 THEN 'no_links' WHEN bad_links > 0 THEN 'aborted' ELSE 'loaded' END
        AS outcome,
    CASE WHEN bad_links = 0 THEN count(*) FILTER (accepted) ELSE 0 END AS vacancies
FROM usable_searches LEFT JOIN judged USING (capture_id)
GROUP BY capture_id
