-- uses: registry
SELECT record_id, name, full_name, inn, kpp, okved, left(okved, 2) AS activity_class
FROM registry
WHERE okved IS NOT NULL
