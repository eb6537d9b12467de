-- The links of the usable API search captures.
-- uses: usable_searches
SELECT * EXCLUDE (item), string_split(item ->> '$.url', '?')[1] AS url
FROM (
    SELECT * EXCLUDE (items),
        unnest(items) AS item,
        (generate_subscripts(items, 1) - 1)::INT AS item_no
    FROM usable_searches
)
WHERE (item ->> '$.url') IS NOT NULL
