-- The latest usable capture of each page of each search run.
-- uses: usable_searches
SELECT *
FROM usable_searches
QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY fetched_at DESC, capture_id DESC) = 1
