-- Days with fewer than 16000 or more than 17000 rows.
WITH readings_clean AS (
    SELECT meter_id,
           ts AT TIME ZONE 'UTC' AS ts,
           CASE WHEN isnan(kWh1_imp) THEN NULL ELSE kWh1_imp END AS k1,
           CASE WHEN isnan(kWh2_imp) THEN NULL ELSE kWh2_imp END AS k2,
           CASE WHEN isnan(kWh3_imp) THEN NULL ELSE kWh3_imp END AS k3,
           CASE WHEN isnan(kWhSYS_imp) THEN NULL ELSE kWhSYS_imp END AS ksys
    FROM readings
),
daily AS (
    SELECT meter_id,
           CAST(ts AS DATE) AS day,
           count(*) AS rows,
           (max(k1) - min(k1)) / 1000.0 AS L1,
           (max(k2) - min(k2)) / 1000.0 AS L2,
           (max(k3) - min(k3)) / 1000.0 AS L3,
           (max(ksys) - min(ksys)) / 1000.0 AS sys_kwh,
           bool_or(CAST(ts AS TIME) <= TIME '00:10:00')
             AND bool_or(CAST(ts AS TIME) >= TIME '23:50:00' AND CAST(ts AS TIME) <= TIME '23:55:59') AS complete
    FROM readings_clean
    GROUP BY meter_id, CAST(ts AS DATE)
),
grid AS (
    SELECT meter_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT meter_id, min(day) AS first_day, max(day) AS last_day FROM daily GROUP BY meter_id)
),
counts AS (
    SELECT g.meter_id, g.day, coalesce(d.rows, 0) AS rows
    FROM grid g LEFT JOIN daily d USING (meter_id, day)
)
SELECT meter_id, day, rows, CASE WHEN rows < 16000 THEN 'low' ELSE 'high' END AS status
FROM counts WHERE rows < 16000 OR rows > 17000
