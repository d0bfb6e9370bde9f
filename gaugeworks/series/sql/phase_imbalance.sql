-- uses: distinct_samples
WITH phases AS (
    SELECT equipment_id, ts, signal_label, arg_min(value, reading_id) AS volts
    FROM distinct_samples
    WHERE equipment_id IS NOT NULL AND signal_label IN ('voltage_a', 'voltage_b', 'voltage_c')
    GROUP BY ALL
), instants AS (
    SELECT equipment_id, ts,
        if(count_if(volts > 0) = 3, (max(volts) - min(volts)) / avg(volts), NULL) AS imbalance
    FROM phases
    GROUP BY ALL
)
SELECT equipment_id, ts::DATE AS reading_date, count(*) AS n_instants,
    count(imbalance) AS n_complete,
    avg(imbalance) AS mean_imbalance, max(imbalance) AS max_imbalance
FROM instants
GROUP BY ALL
