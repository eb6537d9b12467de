-- uses: skill_mentions
SELECT skill, count(*) AS mentions,
    row_number() OVER (ORDER BY count(*) DESC, min(place))::INT AS rank
FROM skill_mentions
WHERE telecom = 1
GROUP BY skill
