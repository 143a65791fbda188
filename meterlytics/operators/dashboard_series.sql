-- Two-minute mean phase powers on 2025-06-15 (yesterday of 2025-06-16), gaps between a meter's bins filled.
WITH long AS (
    UNPIVOT (SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts,
                    CASE WHEN isnan(P1) THEN NULL ELSE P1 END AS P1,
                    CASE WHEN isnan(P2) THEN NULL ELSE P2 END AS P2,
                    CASE WHEN isnan(P3) THEN NULL ELSE P3 END AS P3
             FROM readings
             WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) = DATE '2025-06-15')
    ON P1, P2, P3 INTO NAME measure VALUE v
),
binned AS (
    SELECT meter_id, measure, time_bucket(INTERVAL 2 MINUTE, ts) AS bin_start, avg(v) AS mean
    FROM long WHERE v IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT meter_id, measure, unnest(generate_series(a, b, INTERVAL 2 MINUTE)) AS bin_start
    FROM (SELECT meter_id, measure, min(bin_start) AS a, max(bin_start) AS b FROM binned GROUP BY ALL)
)
SELECT g.meter_id, g.measure, g.bin_start, mean
FROM grid g LEFT JOIN binned USING (meter_id, measure, bin_start)
