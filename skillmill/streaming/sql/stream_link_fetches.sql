-- uses: listed_links, details
SELECT l.capture_id, item_no, l.url, l.fetched_at AS listed_at, d.capture_id AS detail_capture_id,
    (epoch_us(d.fetched_at) - epoch_us(l.fetched_at)) // 1000000 AS delay_seconds
FROM listed_links l
LEFT JOIN (SELECT * FROM details WHERE status = 200) d
    ON d.url = l.url AND d.fetched_at BETWEEN l.fetched_at AND l.fetched_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (
    PARTITION BY l.capture_id, item_no ORDER BY d.fetched_at, d.capture_id
) = 1
