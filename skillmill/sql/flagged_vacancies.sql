-- Stored vacancies, with telecom 1 if the employer is the short name of a telecom company.
-- uses: registry, vacancies
SELECT *,
    (EXISTS (
        SELECT 1 FROM registry WHERE starts_with(okved, '61') AND short_name = employer
    ))::INT AS telecom
FROM vacancies
