-- uses: registry
SELECT record_id, name, inn, okved,
    list_sort(list_distinct([c FOR c IN codes IF starts_with(c, '61')])) AS telecom_codes
FROM (
    SELECT *, list_append(
        document ->> '$.СвОКВЭД.СвОКВЭДДоп[*].КодОКВЭД',
        document ->> '$.СвОКВЭД.СвОКВЭДДоп.КодОКВЭД'
    ) AS codes
    FROM registry
)
WHERE len(telecom_codes) > 0 AND NOT starts_with(coalesce(okved, ''), '61')
