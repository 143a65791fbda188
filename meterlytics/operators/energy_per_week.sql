-- Weekly kWh per phase, weeks Tuesday through Monday labelled by the Monday.
WITH readings_clean AS (
    SELECT meter_id,
           ts AT TIME ZONE 'UTC' AS ts,
           CASE WHEN isnan(kWh1_imp) THEN NULL ELSE kWh1_imp END AS k1,
           CASE WHEN isnan(kWh2_imp) THEN NULL ELSE kWh2_imp END AS k2,
           CASE WHEN isnan(kWh3_imp) THEN NULL ELSE kWh3_imp END AS k3,
           CASE WHEN isnan(kWhSYS_imp) THEN NULL ELSE kWhSYS_imp END AS ksys
    FROM readings
),
labelled AS (
    SELECT *, CAST(CAST(ts AS DATE) + ((7 - isodow(CAST(ts AS DATE)) + 1) % 7) * INTERVAL 1 DAY AS DATE) AS week
    FROM readings_clean
),
weekly AS (
    SELECT meter_id, week,
           (max(k1) - min(k1)) / 1000.0 AS L1,
           (max(k2) - min(k2)) / 1000.0 AS L2,
           (max(k3) - min(k3)) / 1000.0 AS L3
    FROM labelled GROUP BY meter_id, week
),
grid AS (
    SELECT meter_id, CAST(unnest(generate_series(a, b, INTERVAL 7 DAY)) AS DATE) AS week
    FROM (SELECT meter_id, min(week) AS a, max(week) AS b FROM weekly GROUP BY meter_id)
)
SELECT g.meter_id, g.week, w.L1, w.L2, w.L3, w.L1 + w.L2 + w.L3 AS all_phases
FROM grid g LEFT JOIN weekly w USING (meter_id, week)
