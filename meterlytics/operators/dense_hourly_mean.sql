-- Hourly mean system power on whole days of each meter's range.
WITH psys AS (
    SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, CASE WHEN isnan(PSYS) THEN NULL ELSE PSYS END AS x
    FROM readings
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts, x ASC NULLS FIRST) AS i
    FROM psys
),
binned AS (
    SELECT meter_id, time_bucket(INTERVAL 1 HOUR, ts) AS bin_start, count(x) AS values, avg(x) AS mean
    FROM psys GROUP BY ALL
),
grid AS (
    SELECT meter_id, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS bin_start
    FROM (SELECT meter_id, date_trunc('day', min(ts)) AS a, date_trunc('day', max(ts)) + INTERVAL 23 HOUR AS b
          FROM psys GROUP BY meter_id)
)
SELECT g.meter_id, g.bin_start, coalesce(values, 0) AS values, mean
FROM grid g LEFT JOIN binned USING (meter_id, bin_start)
