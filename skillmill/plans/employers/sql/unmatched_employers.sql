-- uses: flagged_vacancies, registry
SELECT employer, count(*) AS vacancies,
    CASE
        WHEN employer IN (SELECT short_name FROM registry WHERE okved IS NOT NULL)
            THEN 'other_activity'
        WHEN employer IN (SELECT short_name FROM registry) THEN 'no_main_code'
        ELSE 'not_in_registry'
    END AS reason
FROM flagged_vacancies
WHERE employer IS NOT NULL AND telecom = 0
GROUP BY employer
