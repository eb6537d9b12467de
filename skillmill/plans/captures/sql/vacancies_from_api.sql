-- uses: details
SELECT capture_id, url, company_name, position, job_description, key_skills
FROM details
WHERE reason IS NULL
