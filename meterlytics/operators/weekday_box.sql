-- Box-plot figures of complete-day system kWh per meter and weekday.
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
days AS (
    SELECT meter_id, day, sys_kwh AS kwh, CAST(isodow(day) - 1 AS INTEGER) AS weekday
    FROM daily WHERE complete AND sys_kwh IS NOT NULL
),
q AS (
    SELECT meter_id, weekday, count(*) AS days,
           quantile_cont(kwh, 0.25) AS q1, quantile_cont(kwh, 0.5) AS median, quantile_cont(kwh, 0.75) AS q3
    FROM days GROUP BY meter_id, weekday
)
SELECT q.meter_id, q.weekday, q.days, q.q1, q.median, q.q3,
       min(d.kwh) FILTER (WHERE d.kwh >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(d.kwh) FILTER (WHERE d.kwh <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE d.kwh < q.q1 - 1.5 * (q.q3 - q.q1) OR d.kwh > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN days d USING (meter_id, weekday)
GROUP BY q.meter_id, q.weekday, q.days, q.q1, q.median, q.q3
