-- Quarter-hourly energy: each rise of the import counter spread evenly over the time it took.
WITH vals AS (
    SELECT meter_id, epoch_us(ts) AS t, max(kWhSYS_imp) AS v
    FROM readings WHERE kWhSYS_imp IS NOT NULL AND NOT isnan(kWhSYS_imp)
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(t) OVER w AS t0, lag(v) OVER w AS v0
    FROM vals WINDOW w AS (PARTITION BY meter_id ORDER BY t)
),
parts AS (
    SELECT *, unnest(range(coalesce(t0, t) // 900000000, t // 900000000 + 1)) * 900000000 AS a FROM steps
)
SELECT
    meter_id,
    make_timestamp(a) AS interval_start,
    sum(coalesce((CASE WHEN v < v0 THEN v ELSE v - v0 END) * (least(t, a + 900000000) - greatest(t0, a)) / (t - t0), 0)) / 1000 AS energy_kwh,
    count(*) FILTER (t < a + 900000000) AS readings
FROM parts GROUP BY meter_id, a
