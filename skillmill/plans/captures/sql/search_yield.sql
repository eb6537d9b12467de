-- uses: listed_links
SELECT search_text, area,
    sum(times)::BIGINT AS links,
    count(*) AS distinct_links,
    count(*) FILTER (searches = 1) AS own_links
FROM (
    SELECT search_text, coalesce(area, 113) AS area, count(*) AS times,
        count(*) OVER (PARTITION BY url) AS searches
    FROM listed_links
    GROUP BY search_text, coalesce(area, 113), url
)
GROUP BY search_text, area
