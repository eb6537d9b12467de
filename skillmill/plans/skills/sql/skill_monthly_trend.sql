-- uses: skill_mentions
WITH monthly AS (
    SELECT *, rank() OVER (PARTITION BY month ORDER BY mentions DESC)::INT AS rank
    FROM (
        SELECT date_trunc('month', fetched_at)::DATE AS month, skill, count(*) AS mentions
        FROM skill_mentions
        WHERE telecom = 1
        GROUP BY ALL
    )
)
SELECT m.*, coalesce(p.mentions, 0) AS previous_mentions, p.rank AS previous_rank
FROM monthly m LEFT JOIN monthly p ON p.skill = m.skill AND p.month = m.month - INTERVAL 1 MONTH
