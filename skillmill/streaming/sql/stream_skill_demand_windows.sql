-- uses: vacancies
SELECT date_trunc('week', fetched_at)::TIMESTAMP - to_weeks(weeks_back) AS window_start, skill,
    count(*) AS vacancies, count(*) FILTER (source = 'api') AS api_vacancies
FROM (
    SELECT *, unnest([0, 1, 2, 3]) AS weeks_back
    FROM (SELECT fetched_at, source, unnest(skills) AS skill FROM vacancies)
)
GROUP BY ALL
