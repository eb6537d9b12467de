-- Distinct API detail captures with their fields; reason is null for the accepted ones.
SELECT *,
    CASE
        WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
        WHEN company_name IS NULL THEN 'no_company'
        WHEN position IS NULL THEN 'no_position'
        WHEN job_description IS NULL THEN 'no_description'
        WHEN json_type(document, '$.key_skills') IS DISTINCT FROM 'ARRAY'
            OR list_count(key_skills) < len(key_skills) THEN 'no_skill_list'
        WHEN len(key_skills) = 0 THEN 'empty_skills'
    END AS reason
FROM (
    SELECT capture_id, timezone('UTC', fetched_at) AS fetched_at, url, status, document,
        document ->> '$.employer.id' AS employer_id,
        document ->> '$.employer.name' AS company_name,
        document ->> '$.name' AS position,
        document ->> '$.description' AS job_description,
        [json_extract_string(s, '$.name') FOR s IN json_extract(document, '$.key_skills[*]')]
            AS key_skills
    FROM (
        SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
        FROM api_vacancy_details
    )
)
