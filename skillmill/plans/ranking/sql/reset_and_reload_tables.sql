-- uses: registry
WITH sizes AS (
    SELECT 'companies' AS table_name, count(*) AS per_load, [0, 1, 2, NULL, NULL, 1] AS loads
    FROM registry
    WHERE starts_with(okved, '61')
    UNION ALL
    SELECT 'vacancies', count(*), [0, 1, 2, 2, NULL, 1] FROM stored_vacancies
)
SELECT generate_subscripts(loads, 1)::INT AS step, table_name,
    unnest(loads) IS NOT NULL AS table_exists, unnest(loads) * per_load AS row_count
FROM sizes
