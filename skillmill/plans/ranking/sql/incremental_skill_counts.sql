-- uses: vacancies
SELECT employer, skill, count(*) AS mentions, min(row_id) AS first_row_id
FROM (SELECT employer, row_id, unnest(pieces) AS skill FROM vacancies WHERE employer IS NOT NULL)
GROUP BY employer, skill
