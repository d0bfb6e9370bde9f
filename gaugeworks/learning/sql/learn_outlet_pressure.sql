-- uses: pressure_drop_asof
WITH drops AS (
    SELECT equipment_id, count(*) AS n, list(pressure_drop ORDER BY pressure_drop) AS sorted
    FROM pressure_drop_asof
    WHERE pressure_drop IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT *, (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) / 2 AS middle FROM drops
), spreads AS (
    SELECT equipment_id, middle, (away[(n + 1) // 2] + away[n // 2 + 1]) / 2 AS mad
    FROM (SELECT *, list_sort([abs(x - middle) FOR x IN sorted]) AS away FROM centred)
), pairs AS (
    SELECT equipment_id, inlet_value AS x, outlet_value AS y
    FROM pressure_drop_asof JOIN spreads USING (equipment_id)
    WHERE pressure_drop IS NOT NULL
        AND (mad = 0 OR pressure_drop BETWEEN middle - 3 * mad AND middle + 3 * mad)
), lines AS (
    SELECT equipment_id, count(*) AS n_pairs, regr_slope(y, x) AS slope,
        regr_intercept(y, x) AS intercept
    FROM pairs
    GROUP BY ALL
    HAVING count(*) >= 10 AND count(DISTINCT x) > 1
)
SELECT equipment_id, n_pairs, slope, intercept, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse,
    max(abs(y - intercept - slope * x)) AS max_error
FROM lines JOIN pairs USING (equipment_id)
GROUP BY ALL
