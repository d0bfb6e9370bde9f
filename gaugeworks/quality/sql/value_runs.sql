-- uses: parsed_readings
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id, tag_id ORDER BY row_seq)
        - row_number() OVER (PARTITION BY batch_id, tag_id, value ORDER BY row_seq) AS island
    FROM parsed_readings
    WHERE tag_id IS NOT NULL
)
SELECT *, row_number() OVER run AS run_position, min(row_seq) OVER run AS run_start_seq
FROM islands
WHERE value IS NOT NULL
WINDOW run AS (PARTITION BY batch_id, tag_id, value, island ORDER BY row_seq)
