-- uses: flagged_vacancies
SELECT row_id, company_name, position, job_description, key_skills
FROM flagged_vacancies
WHERE telecom = 1 AND list_has_all(
    [lower(w) FOR w IN regexp_extract_all(position, '[\p{L}\p{Nd}]+')], ['middle', 'developer']
)
