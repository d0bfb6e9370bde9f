-- uses: job_current_state
WITH measured AS (
    SELECT *, (epoch_us(updated_at) - epoch_us(submitted_at)) / 1e6 AS took,
        status IN ('DONE', 'FAILED') AS finished,
        records_processed IS NOT NULL AND isfinite(duration_seconds)
            AND duration_seconds > 0 AS timed
    FROM job_current_state
), months AS (
    SELECT tenant, strftime(submitted_at, '%Y-%m') AS month, count(*) AS n_jobs,
        count(*) FILTER (status = 'DONE') AS n_done,
        count(*) FILTER (status = 'FAILED') AS n_failed,
        count(*) FILTER (NOT finished) AS n_open,
        list(took ORDER BY took) FILTER (finished) AS sorted,
        sum(records_processed) FILTER (timed) / sum(duration_seconds) FILTER (timed) AS rate
    FROM measured
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted, rate), sorted[(50 * len(sorted) + 99) // 100] AS p50_seconds,
    sorted[(95 * len(sorted) + 99) // 100] AS p95_seconds, rate AS records_per_second
FROM months
