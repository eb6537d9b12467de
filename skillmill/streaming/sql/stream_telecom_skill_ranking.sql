-- uses: details, registry
WITH newest AS (
    SELECT key_skills,
        string_split(regexp_replace(company_name, 'ООО |АО |ПАО ', '', 'gi'), ',')[1] AS employer
    FROM details
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) = 1
),
listed AS (
    SELECT unnest(key_skills) AS name
    FROM newest
    WHERE employer IN (SELECT short_name FROM registry WHERE starts_with(okved, '61'))
)
SELECT skill, count(*) AS mentions, rank() OVER (ORDER BY count(*) DESC)::INT AS rank
FROM (SELECT unnest(string_split(name, ', ')) AS skill FROM listed)
GROUP BY skill
