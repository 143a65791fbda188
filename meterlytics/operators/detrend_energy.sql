-- Half-hourly net counter with its straight-line trend removed, in kWh.
WITH bins AS (
    SELECT meter_id, time_bucket(INTERVAL 30 MINUTE, ts AT TIME ZONE 'UTC') AS bin_start,
           avg(CASE WHEN isnan(kWhSYS_BIL) THEN NULL ELSE kWhSYS_BIL END) AS y
    FROM readings
    WHERE kWhSYS_BIL IS NOT NULL AND NOT isnan(kWhSYS_BIL)
    GROUP BY ALL
),
shifted AS (
    SELECT *, epoch(bin_start) - min(epoch(bin_start)) OVER (PARTITION BY meter_id) AS t FROM bins
),
fit AS (
    SELECT meter_id, count(*) AS bins, regr_slope(y, t) AS b, regr_intercept(y, t) AS a
    FROM shifted GROUP BY meter_id HAVING count(*) >= 2
)
SELECT s.meter_id, s.bin_start, s.y AS mean_wh, (s.y - f.a - f.b * s.t) / 1000 AS residual_kwh
FROM shifted s JOIN fit f USING (meter_id)
