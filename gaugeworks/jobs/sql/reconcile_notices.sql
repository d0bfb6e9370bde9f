-- uses: decode_messages
WITH mentions AS (
    SELECT job_id, count(*) FILTER (kind = 'notice') AS notices,
        count(*) FILTER (kind = 'quality') AS answers
    FROM decode_messages
    WHERE kind <> 'bad'
    GROUP BY job_id
), files AS (
    SELECT job_id, count(content) AS kept FROM uploads GROUP BY job_id
)
SELECT job_id, coalesce(notices, 0) AS n_notices, coalesce(answers, 0) AS n_events,
    coalesce(kept, 0) > 0 AS has_file,
    CASE WHEN n_events > 0 THEN 'finished'
        WHEN n_notices > 0 AND has_file THEN 'waiting'
        WHEN n_notices > 0 THEN 'file_missing'
        WHEN has_file THEN 'unannounced'
        ELSE 'discarded'
    END AS state
FROM files FULL JOIN mentions USING (job_id)
