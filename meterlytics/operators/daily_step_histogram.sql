-- Per meter, day and measure: 400-bin histogram over [0, 4000] of absolute steps at lags 1-4 within the day.
WITH clean AS (
    SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts,
           CASE WHEN isnan(P1) THEN NULL ELSE P1 END AS P1,
           CASE WHEN isnan(P2) THEN NULL ELSE P2 END AS P2,
           CASE WHEN isnan(P3) THEN NULL ELSE P3 END AS P3,
           CASE WHEN isnan(PSYS) THEN NULL ELSE PSYS END AS PSYS
    FROM readings
),
long AS (
    SELECT meter_id, ts, 'P1' AS measure, P1 AS v FROM clean
    UNION ALL SELECT meter_id, ts, 'P2', P2 FROM clean
    UNION ALL SELECT meter_id, ts, 'P3', P3 FROM clean
    UNION ALL SELECT meter_id, ts, 'PSYS', PSYS FROM clean
),
ordered AS (
    SELECT *, CAST(ts AS DATE) AS day,
           row_number() OVER (PARTITION BY meter_id, measure, CAST(ts AS DATE) ORDER BY ts, v ASC NULLS FIRST) AS i
    FROM long
),
steps AS (
    SELECT a.meter_id, a.day, a.measure, abs(a.v - b.v) AS s
    FROM ordered a JOIN ordered b
      ON a.meter_id = b.meter_id AND a.measure = b.measure AND a.day = b.day AND a.i - b.i BETWEEN 1 AND 4
    WHERE a.v IS NOT NULL AND b.v IS NOT NULL
),
binned AS (
    SELECT meter_id, day, measure, CAST(least(floor(s * 400.0 / 4000.0), 399) AS INTEGER) AS bin, count(*) AS n
    FROM steps WHERE s >= 0 AND s <= 4000 GROUP BY ALL
),
days AS (
    SELECT meter_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT meter_id, min(CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS a, max(CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS b
          FROM readings GROUP BY meter_id)
),
grid AS (
    SELECT d.meter_id, d.day, m.measure, CAST(b.bin AS INTEGER) AS bin
    FROM days d, (VALUES ('P1'), ('P2'), ('P3'), ('PSYS')) m(measure), range(0, 400) b(bin)
)
SELECT g.meter_id, g.day, g.measure, g.bin, CAST(coalesce(n, 0) AS BIGINT) AS count,
       CASE WHEN n > 0 THEN log10(n) END AS log10_count
FROM grid g LEFT JOIN binned USING (meter_id, day, measure, bin)
