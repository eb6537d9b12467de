-- uses: details
WITH steps AS (
    SELECT *, lag(key_skills) OVER (PARTITION BY url ORDER BY fetched_at, capture_id) AS earlier
    FROM details
    WHERE reason IS NULL
)
SELECT capture_id, skill, url, fetched_at AS changed_at,
    CASE WHEN list_contains(key_skills, skill) THEN 'added' ELSE 'removed' END AS change
FROM (SELECT *, unnest(list_distinct(list_concat(key_skills, earlier))) AS skill FROM steps)
WHERE list_contains(key_skills, skill) <> list_contains(earlier, skill)
