-- uses: listed_links, details
WITH listed AS (
    SELECT url, count(*) AS times_listed, min(fetched_at) AS first_listed_at
    FROM listed_links
    GROUP BY url
),
tried AS (
    SELECT url, count(*) AS attempts, last(status ORDER BY fetched_at, capture_id) AS last_status
    FROM details
    GROUP BY url
)
SELECT url, times_listed, first_listed_at, coalesce(attempts, 0) AS attempts, last_status
FROM listed LEFT JOIN tried USING (url)
WHERE url NOT IN (SELECT url FROM details WHERE status = 200)
