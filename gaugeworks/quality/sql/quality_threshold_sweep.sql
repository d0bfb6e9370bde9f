-- uses: tag_robust_stats, value_runs
WITH by_deviations AS (
    SELECT r.tenant, r.value, testable, median_value, mad, run_position,
        unnest([2, 3, 4, 6]) AS deviations
    FROM parsed_readings r
    LEFT JOIN tag_robust_stats USING (batch_id, tag_id)
    LEFT JOIN value_runs USING (batch_id, row_seq)
), judged AS (
    SELECT *, unnest([3, 5, 10]) AS run_length,
        testable AND value NOT BETWEEN median_value - deviations * mad
            AND median_value + deviations * mad AS spike
    FROM by_deviations
)
SELECT tenant, deviations, run_length, count(*) AS n_rows,
    count(*) FILTER (spike) AS n_spike,
    count(*) FILTER (run_position >= run_length) AS n_frozen,
    count(*) FILTER (spike OR run_position >= run_length) AS n_either
FROM judged
GROUP BY ALL
