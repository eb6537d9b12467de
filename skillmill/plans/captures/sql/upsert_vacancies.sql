-- uses: details
SELECT url, capture_id, fetched_at, company_name, position, job_description,
    array_to_string(key_skills, ', ') AS key_skills
FROM details
WHERE reason IS NULL OR status = 404
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) = 1
    AND reason IS NULL
