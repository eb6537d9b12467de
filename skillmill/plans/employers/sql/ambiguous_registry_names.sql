-- uses: registry, vacancies
SELECT short_name,
    count(DISTINCT inn) AS companies,
    count(DISTINCT inn) FILTER (starts_with(okved, '61')) AS telecom_companies,
    (SELECT count(*) FROM vacancies WHERE employer = short_name) AS vacancies
FROM registry
WHERE inn <> '' AND short_name IS NOT NULL
GROUP BY short_name
HAVING companies >= 2 AND telecom_companies >= 1
