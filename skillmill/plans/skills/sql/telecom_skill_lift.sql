-- uses: flagged_vacancies
SELECT skill,
    count(*) AS all_vacancies,
    count(*) FILTER (telecom = 1) AS telecom_vacancies,
    (count(*) FILTER (telecom = 1) / (SELECT nullif(sum(telecom), 0) FROM flagged_vacancies))
        / (count(*) / (SELECT count(*) FROM flagged_vacancies)) AS lift
FROM (SELECT telecom, unnest(skills) AS skill FROM flagged_vacancies)
GROUP BY skill
