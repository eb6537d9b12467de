-- The latest detail capture of each address, whatever its status.
-- uses: details
SELECT url, reason, company_name, position, job_description,
    array_to_string(key_skills, ', ') AS key_skills
FROM details
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) = 1
