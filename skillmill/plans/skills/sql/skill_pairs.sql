-- uses: vacancies
WITH asked AS (
    SELECT *, count(*) OVER (PARTITION BY skill) AS demand
    FROM (SELECT row_id, unnest(skills) AS skill FROM vacancies)
)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS vacancies,
    count(*) / (a.demand + b.demand - count(*)) AS jaccard
FROM asked a JOIN asked b ON a.row_id = b.row_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.demand, b.demand
