-- Five-minute mean phase powers stacked P3, P1, P2.
WITH binned AS (
    SELECT meter_id, time_bucket(INTERVAL 5 MINUTE, ts AT TIME ZONE 'UTC') AS bin_start,
           coalesce(avg(CASE WHEN isnan(P3) THEN NULL ELSE P3 END), 0) AS m3,
           coalesce(avg(CASE WHEN isnan(P1) THEN NULL ELSE P1 END), 0) AS m1,
           coalesce(avg(CASE WHEN isnan(P2) THEN NULL ELSE P2 END), 0) AS m2
    FROM readings GROUP BY ALL
)
SELECT meter_id, bin_start, m3 AS p3, m3 + m1 AS p3_p1, m3 + m1 + m2 AS p3_p1_p2 FROM binned
