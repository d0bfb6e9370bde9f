-- uses: timed_messages
SELECT n.message_id, n.job_id, n.tenant, e.message_id AS event_message_id,
    (epoch_us(e.published_at) - epoch_us(n.published_at)) / 1e6 AS latency_seconds
FROM timed_messages n
LEFT JOIN (SELECT * FROM timed_messages WHERE kind = 'quality') e
    ON e.job_id = n.job_id
    AND e.published_at BETWEEN n.published_at AND n.published_at + INTERVAL 1 HOUR
WHERE n.kind = 'notice'
QUALIFY row_number() OVER (PARTITION BY n.message_id ORDER BY e.published_at, e.message_id) = 1
