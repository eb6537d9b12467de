-- uses: vacancies
SELECT employer, fetched_at::DATE AS day, count(*) AS vacancies,
    string_agg(key_skills, ', ' ORDER BY row_id) AS skill_text
FROM vacancies
WHERE company_name IS NOT NULL AND key_skills IS NOT NULL
GROUP BY ALL
