-- Phase powers of every reading, NaN as NULL.
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts,
       CASE WHEN isnan(P1) THEN NULL ELSE P1 END AS P1,
       CASE WHEN isnan(P2) THEN NULL ELSE P2 END AS P2,
       CASE WHEN isnan(P3) THEN NULL ELSE P3 END AS P3
FROM readings
