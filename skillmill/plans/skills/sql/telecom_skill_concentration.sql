-- uses: flagged_vacancies
SELECT skill,
    sum(own)::BIGINT AS vacancies,
    count(*) AS employers,
    first(employer ORDER BY own DESC, employer) AS top_employer,
    max(own) / sum(own) AS top_share,
    pow(sum(own), 2) / sum(pow(own, 2)) AS effective_employers
FROM (
    SELECT skill, employer, count(*) AS own
    FROM (SELECT employer, unnest(skills) AS skill FROM flagged_vacancies WHERE telecom = 1)
    GROUP BY skill, employer
)
GROUP BY skill
