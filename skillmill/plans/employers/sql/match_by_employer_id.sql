-- uses: details, registry
SELECT employer_id, company_name, vacancies,
    max(exact_telecom) OVER (PARTITION BY employer_id) AS telecom, exact_telecom
FROM (
    SELECT employer_id, company_name, count(*) AS vacancies,
        (string_split(regexp_replace(company_name, 'ООО |АО |ПАО ', '', 'gi'), ',')[1] IN (
            SELECT short_name FROM registry
            WHERE starts_with(okved, '61') AND short_name IS NOT NULL
        ))::INT AS exact_telecom
    FROM (
        SELECT * FROM details
        WHERE reason IS NULL
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) = 1
    )
    WHERE employer_id <> ''
    GROUP BY employer_id, company_name
)
