-- Per meter, counts of phase-1 power in 400 bins over [0, 4000].
WITH vals AS (
    SELECT meter_id, CASE WHEN isnan(P1) THEN NULL ELSE P1 END AS v FROM readings
),
binned AS (
    SELECT meter_id, CAST(least(floor((v - 0.0) * 400.0 / 4000.0), 399) AS INTEGER) AS bin, count(*) AS n
    FROM vals WHERE v >= 0.0 AND v <= 4000.0 GROUP BY ALL
),
grid AS (
    SELECT m.meter_id, CAST(b.bin AS INTEGER) AS bin
    FROM (SELECT DISTINCT meter_id FROM readings) m, range(0, 400) b(bin)
)
SELECT g.meter_id, g.bin, 0.0 + g.bin * 10.0 AS bin_start, CAST(coalesce(n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN binned USING (meter_id, bin)
