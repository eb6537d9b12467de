-- uses: activity_code_ancestors, registry
SELECT ancestor AS code,
    count(record_id) FILTER (distance = 0) AS own_records,
    count(record_id) AS total_records,
    count(DISTINCT nullif(inn, '')) AS companies
FROM activity_code_ancestors a LEFT JOIN registry r ON r.okved = a.code
GROUP BY ancestor
