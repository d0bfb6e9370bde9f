WITH ordered AS (
    SELECT * REPLACE (make_timestamp(epoch_us(event_at)) AS event_at),
        row_number() OVER history AS step,
        count(*) FILTER (status = 'PENDING') OVER history AS submissions
    FROM (SELECT DISTINCT ON (event_id) * FROM job_events) e
    WINDOW history AS (PARTITION BY job_id ORDER BY e.event_at, event_id)
)
SELECT job_id, first(tenant ORDER BY step) AS tenant, first(file_name ORDER BY step) AS file_name,
    min(event_at) AS submitted_at, last(status ORDER BY step) AS status,
    max(event_at) AS updated_at, count(*) AS n_events,
    last(outcome ORDER BY step) FILTER (outcome IS NOT NULL) AS outcome
FROM ordered
WHERE submissions > 0
GROUP BY job_id
