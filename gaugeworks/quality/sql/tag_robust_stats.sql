-- uses: parsed_readings
WITH series AS (
    SELECT batch_id, tag_id, count(*) AS n_rows, count(value) AS n,
        list(value ORDER BY value) FILTER (value IS NOT NULL) AS sorted
    FROM parsed_readings
    WHERE tag_id IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT *, (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) / 2 AS median_value FROM series
), distances AS (
    SELECT *, list_sort([abs(v - median_value) FOR v IN sorted]) AS away FROM centred
)
SELECT batch_id, tag_id, n_rows, n AS n_values, median_value,
    (away[(n + 1) // 2] + away[n // 2 + 1]) / 2 AS mad,
    median_value - 3 * mad AS lower_bound,
    median_value + 3 * mad AS upper_bound,
    coalesce(n_rows >= 4 AND mad > 0, false) AS testable
FROM distances
