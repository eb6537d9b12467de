-- uses: details
SELECT *, (
    SELECT min(fetched_at) FROM details d
    WHERE d.url = seen.url AND status = 404 AND fetched_at > last_seen
) AS closed_at
FROM (
    SELECT url, count(*) AS sightings, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM details
    WHERE status = 200
    GROUP BY url
) seen
