-- uses: registry, skill_mentions
SELECT activity_class,
    row_number() OVER (PARTITION BY activity_class ORDER BY count(*) DESC, min(place))::INT AS rank,
    skill, count(*) AS mentions
FROM skill_mentions
JOIN (
    SELECT DISTINCT short_name, left(okved, 2) AS activity_class
    FROM registry
    WHERE length(okved) >= 2
) ON short_name = employer
GROUP BY activity_class, skill
QUALIFY rank <= 10
