-- Sample std of consecutive system-power steps under 50 W per five-minute bin.
WITH psys AS (
    SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, CASE WHEN isnan(PSYS) THEN NULL ELSE PSYS END AS x
    FROM readings
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts, x ASC NULLS FIRST) AS i
    FROM psys
),
steps AS (
    SELECT meter_id, ts, x - lag(x) OVER (PARTITION BY meter_id ORDER BY ts, x ASC NULLS FIRST) AS s FROM psys
)
SELECT meter_id, time_bucket(INTERVAL 5 MINUTE, ts) AS bin_start, count(*) AS steps, stddev_samp(s) AS noise
FROM steps WHERE abs(s) < 50 GROUP BY ALL
