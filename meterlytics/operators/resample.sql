-- Fifteen-minute statistics of system power, empty bins inside each meter's range included.
WITH psys AS (
    SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, CASE WHEN isnan(PSYS) THEN NULL ELSE PSYS END AS x
    FROM readings
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts, x ASC NULLS FIRST) AS i
    FROM psys
),
vals AS (SELECT meter_id, ts, x, time_bucket(INTERVAL 15 MINUTE, ts) AS bin_start FROM psys WHERE x IS NOT NULL),
binned AS (
    SELECT meter_id, bin_start, count(*) AS count, min(x) AS min, max(x) AS max,
           quantile_cont(x, 0.5) AS median, avg(x) AS mean, sum(x) AS sum, var_samp(x) AS var,
           arg_min(x, (ts, x)) AS open, arg_max(x, (ts, x)) AS close
    FROM vals GROUP BY ALL
),
grid AS (
    SELECT meter_id, unnest(generate_series(a, b, INTERVAL 15 MINUTE)) AS bin_start
    FROM (SELECT meter_id, min(bin_start) AS a, max(bin_start) AS b FROM binned GROUP BY meter_id)
)
SELECT g.meter_id, g.bin_start, coalesce(count, 0) AS count, min, max, median, mean, sum, var, open, close
FROM grid g LEFT JOIN binned USING (meter_id, bin_start)
