-- uses: vacancies
WITH known AS (
    SELECT skill
    FROM (SELECT unnest(skills) AS skill FROM vacancies)
    GROUP BY skill
    HAVING count(*) >= 5
),
found AS MATERIALIZED (
    SELECT row_id, skill, job_description
    FROM vacancies JOIN known ON contains(job_description, skill)
    WHERE NOT list_contains(skills, skill)
)
SELECT row_id, skill
FROM found
WHERE regexp_matches(
    job_description, '(^|[^\p{L}\p{Nd}])' || regexp_escape(skill) || '($|[^\p{L}\p{Nd}+#])'
)
