-- uses: vacancies
SELECT company_name, employer, count(*) AS vacancies
FROM vacancies
WHERE company_name IS NOT NULL
GROUP BY company_name, employer
