-- uses: registry
SELECT okved, records, code AS dictionary_code, section, name AS activity_name,
    CASE WHEN code IS NULL THEN 'unknown' WHEN code = okved THEN 'exact' ELSE 'broader' END
        AS match_kind
FROM (SELECT okved, count(*) AS records FROM registry WHERE okved IS NOT NULL GROUP BY okved)
LEFT JOIN activity_codes ON code <> '' AND starts_with(okved, code)
QUALIFY row_number() OVER (PARTITION BY okved ORDER BY length(code) DESC) = 1
