-- Absolute system-power differences at lags one to four, duplicates kept.
WITH psys AS (
    SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, CASE WHEN isnan(PSYS) THEN NULL ELSE PSYS END AS x
    FROM readings
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts, x ASC NULLS FIRST) AS i
    FROM psys
)
SELECT a.meter_id, a.ts, CAST(a.i - b.i AS INTEGER) AS lag, abs(a.x - b.x) AS step
FROM ordered a JOIN ordered b ON a.meter_id = b.meter_id AND a.i - b.i BETWEEN 1 AND 4
WHERE a.x IS NOT NULL AND b.x IS NOT NULL
