-- uses: registry
WITH RECURSIVE bearers AS (SELECT DISTINCT inn, short_name FROM registry WHERE inn <> ''),
firsts AS (
    SELECT inn, min(inn) OVER (PARTITION BY short_name) AS other FROM bearers WHERE short_name <> ''
),
links AS (SELECT inn, other FROM firsts UNION SELECT other, inn FROM firsts),
reached AS (
    SELECT inn, inn AS other FROM bearers
    UNION
    SELECT r.inn, l.other FROM reached r JOIN links l ON l.inn = r.other
)
SELECT inn, min(other) AS group_inn, count(*) AS group_size
FROM reached
GROUP BY inn
