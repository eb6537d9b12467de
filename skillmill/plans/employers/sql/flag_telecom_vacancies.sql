-- uses: flagged_vacancies
SELECT row_id, employer, telecom
FROM flagged_vacancies
