-- uses: responses
WITH blocked AS (
    SELECT split_part(source, '_', 1) AS source, fetched_at,
        fetched_at - lag(fetched_at) OVER (PARTITION BY source ORDER BY fetched_at) AS gap
    FROM responses
    WHERE source IN ('api_vacancy_details', 'html_vacancy_pages') AND status IN (403, 429)
),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY source ORDER BY fetched_at)
            AS episode
    FROM blocked
)
SELECT source, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS captures
FROM numbered
GROUP BY source, episode
