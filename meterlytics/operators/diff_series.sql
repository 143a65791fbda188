-- System power minus that of the previous reading of the meter.
WITH psys AS (
    SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, CASE WHEN isnan(PSYS) THEN NULL ELSE PSYS END AS x
    FROM readings
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts, x ASC NULLS FIRST) AS i
    FROM psys
)
SELECT meter_id, ts, x AS PSYS,
       x - lag(x) OVER (PARTITION BY meter_id ORDER BY ts, x ASC NULLS FIRST) AS diff
FROM psys
