-- uses: registry, skill_mentions
SELECT code,
    row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, min(place))::INT AS rank,
    activity_name, skill, count(*) AS mentions
FROM skill_mentions
JOIN (
    SELECT DISTINCT short_name, code, a.name AS activity_name
    FROM registry JOIN activity_codes a ON starts_with(okved, code)
    WHERE starts_with(code, '61')
) ON short_name = employer
GROUP BY code, activity_name, skill
QUALIFY rank <= 10
