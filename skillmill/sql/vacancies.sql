-- Stored vacancies with their employer, their mentions and their distinct skills.
SELECT * REPLACE (timezone('UTC', fetched_at) AS fetched_at),
    string_split(regexp_replace(company_name, 'ООО |АО |ПАО ', '', 'gi'), ',')[1] AS employer,
    string_split(key_skills, ', ') AS pieces,
    list_distinct([s FOR s IN string_split(coalesce(key_skills, ''), ', ') IF s <> '']) AS skills
FROM stored_vacancies
