-- uses: parsed_readings
WITH islands AS (
    SELECT tag_id, value,
        row_number() OVER (PARTITION BY tag_id ORDER BY batch_id, row_seq) AS step,
        step - row_number() OVER (PARTITION BY tag_id, value ORDER BY batch_id, row_seq) AS island
    FROM parsed_readings
    WHERE tag_id IS NOT NULL
), placed AS (
    SELECT *,
        if(value IS NULL, 0, row_number() OVER (PARTITION BY tag_id, value, island ORDER BY step))
            AS nth
    FROM islands
)
SELECT tag_id, count(*) AS n_rows, count(*) FILTER (nth = 5) AS n_episodes,
    count(*) FILTER (nth >= 5) AS n_frozen, max(nth) AS longest_run,
    last(value ORDER BY step) AS current_value, last(nth ORDER BY step) AS current_run
FROM placed
GROUP BY tag_id
