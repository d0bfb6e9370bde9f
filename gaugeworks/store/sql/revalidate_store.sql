-- uses: stored_readings, labels_by_flags
WITH readings AS (
    SELECT reading_id, tag_id, ts, quality, date_trunc('month', ts) AS batch,
        CASE WHEN isfinite(value) THEN value END AS v
    FROM stored_readings
), series AS (
    SELECT batch, tag_id, count(v) AS n, list(v ORDER BY v) FILTER (v IS NOT NULL) AS sorted
    FROM readings
    GROUP BY ALL
    HAVING count(*) >= 4
), centred AS (
    SELECT *, (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) / 2 AS middle FROM series
), spreads AS (
    SELECT batch, tag_id, middle, (away[(n + 1) // 2] + away[n // 2 + 1]) / 2 AS mad
    FROM (SELECT *, list_sort([abs(x - middle) FOR x IN sorted]) AS away FROM centred)
), flagged AS (
    SELECT reading_id, tag_id, ts, quality,
        v IS NULL OR ts NOT BETWEEN '2016-01-04' AND '2026-01-02'
            OR coalesce(lag(ts) OVER earlier = ts, false) AS is_outlier,
        coalesce(mad > 0 AND (v < middle - 3 * mad OR v > middle + 3 * mad), false) AS is_spike,
        tag_id IS NOT NULL AND count(v) OVER last_five = 5
            AND min(v) OVER last_five = max(v) OVER last_five AS is_frozen
    FROM readings LEFT JOIN spreads USING (batch, tag_id)
    WINDOW earlier AS (PARTITION BY batch, tag_id ORDER BY ts, reading_id),
        last_five AS (PARTITION BY batch, tag_id ORDER BY ts, reading_id ROWS 4 PRECEDING)
)
SELECT reading_id, tag_id, ts, quality AS old_quality, label AS new_quality
FROM flagged JOIN labels_by_flags USING (is_outlier, is_spike, is_frozen)
WHERE quality IS DISTINCT FROM label
