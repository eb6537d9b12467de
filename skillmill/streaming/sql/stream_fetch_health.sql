-- uses: responses
SELECT source, date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS captures,
    count(*) FILTER (status = 200) AS ok,
    count(*) FILTER (status IN (403, 429)) AS blocked,
    count(*) FILTER (status = 404) AS gone,
    captures - ok - blocked - gone AS failed
FROM responses
GROUP BY source, hour_start
