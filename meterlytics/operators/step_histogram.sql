-- Per meter, counts of pooled absolute steps in 999 bins over [1, 1000].
WITH psys AS (
    SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, CASE WHEN isnan(PSYS) THEN NULL ELSE PSYS END AS x
    FROM readings
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts, x ASC NULLS FIRST) AS i
    FROM psys
),
steps AS (
    SELECT a.meter_id, abs(a.x - b.x) AS v
    FROM ordered a JOIN ordered b ON a.meter_id = b.meter_id AND a.i - b.i BETWEEN 1 AND 4
    WHERE a.x IS NOT NULL AND b.x IS NOT NULL
),
binned AS (
    SELECT meter_id, CAST(least(floor((v - 1.0) * 999.0 / 999.0), 998) AS INTEGER) AS bin, count(*) AS n
    FROM steps WHERE v >= 1.0 AND v <= 1000.0 GROUP BY ALL
),
grid AS (
    SELECT m.meter_id, CAST(b.bin AS INTEGER) AS bin
    FROM (SELECT DISTINCT meter_id FROM readings) m, range(0, 999) b(bin)
)
SELECT g.meter_id, g.bin, 1.0 + g.bin * (999.0 / 999) AS bin_start, CAST(coalesce(n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN binned USING (meter_id, bin)
