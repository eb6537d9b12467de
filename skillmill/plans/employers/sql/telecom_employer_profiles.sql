-- uses: flagged_vacancies
WITH hiring AS (
    SELECT employer, count(*) AS vacancies, count(DISTINCT position) AS positions,
        min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM flagged_vacancies
    WHERE telecom = 1
    GROUP BY employer
),
demand AS (
    SELECT employer, skill, count(*) AS wanted
    FROM (SELECT employer, unnest(skills) AS skill FROM flagged_vacancies)
    GROUP BY employer, skill
),
ranked AS (
    SELECT employer, list(skill ORDER BY wanted DESC, skill) AS in_order
    FROM demand
    GROUP BY employer
)
SELECT employer, vacancies, positions, coalesce(len(in_order), 0) AS skills, first_seen, last_seen,
    coalesce(in_order[1:3], []) AS top_skills
FROM hiring LEFT JOIN ranked USING (employer)
