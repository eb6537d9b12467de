-- uses: vacancies
SELECT min(row_id) AS row_id, company_name, position, key_skills, count(*) AS copies,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM vacancies
GROUP BY company_name, position, job_description, key_skills
