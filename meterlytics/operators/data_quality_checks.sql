-- Per-meter quality summary.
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
)
SELECT meter_id,
       CAST(sum(rows) AS BIGINT) AS rows,
       CAST(max(day) - min(day) + 1 AS INTEGER) AS days,
       CAST(count(*) AS INTEGER) AS days_with_data,
       CAST(count(*) FILTER (WHERE complete) AS INTEGER) AS complete_days,
       CAST(count(*) FILTER (WHERE rows < 16000) + (max(day) - min(day) + 1 - count(*)) AS INTEGER) AS low_days,
       CAST(count(*) FILTER (WHERE rows > 17000) AS INTEGER) AS high_days
FROM daily GROUP BY meter_id
