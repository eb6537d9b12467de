WITH RECURSIVE nodes AS (SELECT DISTINCT * FROM activity_codes),
lines AS (
    SELECT code, code AS ancestor, parent_code, name, [code] AS visited FROM nodes
    UNION ALL
    SELECT l.code, n.code, n.parent_code, n.name, list_append(l.visited, n.code)
    FROM lines l JOIN nodes n ON n.code = l.parent_code
    WHERE NOT list_contains(l.visited, n.code)
)
SELECT code, ancestor, (len(visited) - 1)::INT AS distance, name AS ancestor_name
FROM lines
