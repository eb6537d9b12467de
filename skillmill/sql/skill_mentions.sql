-- One row per mention of a skill; place orders the mentions as the table does.
-- uses: flagged_vacancies
SELECT row_id, fetched_at, search_text, area, employer, telecom,
    unnest(pieces) AS skill,
    [row_id, generate_subscripts(pieces, 1)] AS place
FROM flagged_vacancies
