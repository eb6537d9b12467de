-- uses: vacancies, skill_mentions
SELECT coalesce(word, 'unstated') AS level,
    row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, min(place))::INT AS rank,
    skill, count(*) AS mentions
FROM skill_mentions
LEFT JOIN (
    SELECT DISTINCT row_id, word
    FROM (
        SELECT row_id, unnest(regexp_extract_all(lower(position), '[\p{L}\p{Nd}]+')) AS word
        FROM vacancies
    )
    WHERE word IN ('junior', 'middle', 'senior', 'lead')
) USING (row_id)
WHERE telecom = 1
GROUP BY word, skill
QUALIFY rank <= 10
