-- uses: flagged_vacancies
WITH RECURSIVE baskets AS (SELECT row_id, skills FROM flagged_vacancies WHERE telecom = 1),
singles AS (
    SELECT skill, list(row_id) AS holders,
        (SELECT greatest(10, count(*) / 100) FROM baskets) AS needed
    FROM (SELECT row_id, unnest(skills) AS skill FROM baskets)
    GROUP BY skill
),
frequent AS (
    SELECT [skill] AS members, holders FROM singles WHERE len(holders) >= needed
    UNION ALL
    SELECT list_append(f.members, s.skill), list_intersect(f.holders, s.holders)
    FROM frequent f JOIN singles s ON s.skill > f.members[-1] AND len(s.holders) >= needed
    WHERE len(list_intersect(f.holders, s.holders)) >= needed
)
SELECT array_to_string(members, ', ') AS skills, len(members)::INT AS size,
    len(holders) AS vacancies
FROM frequent
WHERE len(members) > 1
