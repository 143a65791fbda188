-- Readings where the system import counter falls below the previous reading.
WITH vals AS (
    SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, kWhSYS_imp AS v
    FROM readings WHERE kWhSYS_imp IS NOT NULL AND NOT isnan(kWhSYS_imp)
),
lagged AS (
    SELECT *, lag(v) OVER (PARTITION BY meter_id ORDER BY ts, v) AS prev FROM vals
)
SELECT meter_id, ts, prev AS previous_value, v AS value, prev - v AS drop FROM lagged WHERE v < prev
