-- uses: flagged_readings
WITH days AS (
    SELECT tenant, ts::DATE AS reading_date, count(*) AS n_rows,
        count(*) FILTER (is_spike) AS n_spike, count(*) FILTER (is_frozen) AS n_frozen
    FROM flagged_readings
    WHERE in_range
    GROUP BY ALL
)
SELECT d.tenant, d.reading_date, d.n_rows, d.n_spike, d.n_frozen,
    sum(w.n_spike) / sum(w.n_rows) AS spike_rate_7d,
    sum(w.n_frozen) / sum(w.n_rows) AS frozen_rate_7d
FROM days d
JOIN days w ON w.tenant = d.tenant AND w.reading_date BETWEEN d.reading_date - 6 AND d.reading_date
GROUP BY ALL
