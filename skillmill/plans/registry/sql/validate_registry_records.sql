-- uses: registry
SELECT *
FROM (
    SELECT record_id, unnest([
        CASE WHEN coalesce(name, '') = '' THEN 'no_name' END,
        CASE WHEN coalesce(full_name, '') = '' THEN 'no_full_name' END,
        CASE WHEN coalesce(inn, '') = '' THEN 'no_inn' END,
        CASE WHEN coalesce(kpp, '') = '' THEN 'no_kpp' END,
        CASE
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_data'
            WHEN json_type(document, '$.СвОКВЭД') IS DISTINCT FROM 'OBJECT' THEN 'no_activity'
            WHEN json_type(document, '$.СвОКВЭД.СвОКВЭДОсн') IS DISTINCT FROM 'OBJECT'
                THEN 'no_main_activity'
            WHEN coalesce(okved, '') = '' THEN 'no_code'
        END
    ]) AS problem
    FROM registry
)
WHERE problem IS NOT NULL
