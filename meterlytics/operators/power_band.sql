-- Five-minute min, mean and max of each phase power and system power.
WITH long AS (
    UNPIVOT (SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts,
                    CASE WHEN isnan(P1) THEN NULL ELSE P1 END AS P1,
                    CASE WHEN isnan(P2) THEN NULL ELSE P2 END AS P2,
                    CASE WHEN isnan(P3) THEN NULL ELSE P3 END AS P3,
                    CASE WHEN isnan(PSYS) THEN NULL ELSE PSYS END AS PSYS
             FROM readings)
    ON P1, P2, P3, PSYS INTO NAME measure VALUE v
),
binned AS (
    SELECT meter_id, measure, time_bucket(INTERVAL 5 MINUTE, ts) AS bin_start, min(v) AS min, avg(v) AS mean, max(v) AS max
    FROM long WHERE v IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT meter_id, measure, unnest(generate_series(a, b, INTERVAL 5 MINUTE)) AS bin_start
    FROM (SELECT meter_id, measure, min(bin_start) AS a, max(bin_start) AS b FROM binned GROUP BY ALL)
)
SELECT g.meter_id, g.measure, g.bin_start, min, mean, max
FROM grid g LEFT JOIN binned USING (meter_id, measure, bin_start)
