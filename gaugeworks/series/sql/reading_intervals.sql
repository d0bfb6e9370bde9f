-- uses: stored_readings
WITH steps AS (
    SELECT tag_id, lag(ts) OVER (PARTITION BY tag_id ORDER BY ts) AS since, ts,
        epoch_us(ts) - epoch_us(since) AS micros
    FROM (SELECT DISTINCT tag_id, ts FROM stored_readings WHERE tag_id IS NOT NULL)
    QUALIFY since IS NOT NULL
), usuals AS (
    SELECT tag_id, list(micros ORDER BY micros)[(count(*) + 1) // 2] AS usual
    FROM steps
    GROUP BY ALL
)
SELECT * FROM steps JOIN usuals USING (tag_id)
