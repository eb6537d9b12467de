-- uses: registry
SELECT prefix, record_id, name, inn, okved
FROM (SELECT *, unnest(['6', '61', '61.1', '61.10.1', '62.0', '46.61']) AS prefix FROM registry)
WHERE starts_with(okved, prefix)
