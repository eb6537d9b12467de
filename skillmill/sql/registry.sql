-- Registry records with their main activity code and short name.
SELECT *,
    document ->> '$.СвОКВЭД.СвОКВЭДОсн.КодОКВЭД' AS okved,
    string_split(name, '"')[2] AS short_name
FROM (
    SELECT *, CASE WHEN json_valid(data) THEN data::JSON END AS document
    FROM registry_records
)
