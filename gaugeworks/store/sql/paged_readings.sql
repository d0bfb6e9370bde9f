-- uses: stored_readings
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY tag_id ORDER BY ts DESC, reading_id DESC) AS place
    FROM stored_readings
    WHERE tag_id IS NOT NULL
), paged AS (
    SELECT tag_id, (place + 99) // 100 AS page_no, count(*) AS n_rows,
        arg_min(ts, place) AS first_ts, arg_min(reading_id, place) AS first_reading_id,
        arg_max(ts, place) AS last_ts, arg_max(reading_id, place) AS last_reading_id
    FROM placed
    GROUP BY ALL
)
SELECT *, page_no < max(page_no) OVER (PARTITION BY tag_id) AS has_next FROM paged
