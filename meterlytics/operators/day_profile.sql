-- Mean power per two-minute slot of every day of each meter's range, with its log10.
WITH long AS (
    UNPIVOT (SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts,
                    CASE WHEN isnan(P1) THEN NULL ELSE P1 END AS P1,
                    CASE WHEN isnan(P2) THEN NULL ELSE P2 END AS P2,
                    CASE WHEN isnan(P3) THEN NULL ELSE P3 END AS P3,
                    CASE WHEN isnan(PSYS) THEN NULL ELSE PSYS END AS PSYS
             FROM readings)
    ON P1, P2, P3, PSYS INTO NAME measure VALUE v
),
slots AS (
    SELECT meter_id, CAST(ts AS DATE) AS day,
           CAST(floor((epoch_us(ts) - epoch_us(date_trunc('day', ts))) / 120000000) AS INTEGER) AS slot,
           measure, avg(v) AS mean
    FROM long GROUP BY ALL
),
days AS (
    SELECT meter_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT meter_id, min(CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS a, max(CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS b
          FROM readings GROUP BY meter_id)
),
grid AS (
    SELECT d.meter_id, d.day, CAST(s.slot AS INTEGER) AS slot, m.measure
    FROM days d, range(0, 720) s(slot), (VALUES ('P1'), ('P2'), ('P3'), ('PSYS')) m(measure)
)
SELECT g.meter_id, g.day, g.slot, g.measure, s.mean, CASE WHEN s.mean > 0 THEN log10(s.mean) END AS log10_mean
FROM grid g LEFT JOIN slots s USING (meter_id, day, slot, measure)
