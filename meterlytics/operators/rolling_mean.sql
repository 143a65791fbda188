-- Trailing mean of system power over 60 readings, NULL unless all 60 hold a value.
WITH psys AS (
    SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, CASE WHEN isnan(PSYS) THEN NULL ELSE PSYS END AS x
    FROM readings
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts, x ASC NULLS FIRST) AS i
    FROM psys
)
SELECT meter_id, ts, x AS PSYS,
       CASE WHEN count(x) OVER w = 60 THEN avg(x) OVER w END AS rolling_mean
FROM psys
WINDOW w AS (PARTITION BY meter_id ORDER BY ts, x ASC NULLS FIRST ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
