-- uses: distinct_samples
SELECT o.reading_id, o.equipment_id, o.ts, o.value AS outlet_value, i.ts AS inlet_ts,
    i.value AS inlet_value, i.value - o.value AS pressure_drop
FROM distinct_samples o
LEFT JOIN (SELECT * FROM distinct_samples WHERE signal_label = 'pressure_inlet') i
    ON i.equipment_id = o.equipment_id
    AND i.ts BETWEEN o.ts - INTERVAL 60 SECOND AND o.ts + INTERVAL 60 SECOND
WHERE o.signal_label = 'pressure_outlet' AND o.equipment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY o.reading_id ORDER BY abs(epoch_us(i.ts) - epoch_us(o.ts)), i.ts, i.reading_id
) = 1
