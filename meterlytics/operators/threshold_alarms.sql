-- Voltage, current and frequency alarms from fixed limits around nominal values.
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'OV1' AS code, V1N AS value FROM readings WHERE NOT isnan(V1N) AND V1N > 276
UNION ALL
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'UV1' AS code, V1N AS value FROM readings WHERE NOT isnan(V1N) AND V1N < 184
UNION ALL
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'OI1' AS code, A1 AS value FROM readings WHERE NOT isnan(A1) AND abs(A1) > 80
UNION ALL
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'UI1' AS code, A1 AS value FROM readings WHERE NOT isnan(A1) AND abs(A1) < 0.02
UNION ALL
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'OV2' AS code, V2N AS value FROM readings WHERE NOT isnan(V2N) AND V2N > 276
UNION ALL
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'UV2' AS code, V2N AS value FROM readings WHERE NOT isnan(V2N) AND V2N < 184
UNION ALL
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'OI2' AS code, A2 AS value FROM readings WHERE NOT isnan(A2) AND abs(A2) > 80
UNION ALL
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'UI2' AS code, A2 AS value FROM readings WHERE NOT isnan(A2) AND abs(A2) < 0.02
UNION ALL
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'OV3' AS code, V3N AS value FROM readings WHERE NOT isnan(V3N) AND V3N > 276
UNION ALL
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'UV3' AS code, V3N AS value FROM readings WHERE NOT isnan(V3N) AND V3N < 184
UNION ALL
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'OI3' AS code, A3 AS value FROM readings WHERE NOT isnan(A3) AND abs(A3) > 80
UNION ALL
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'UI3' AS code, A3 AS value FROM readings WHERE NOT isnan(A3) AND abs(A3) < 0.02
UNION ALL
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'OV12' AS code, V12 AS value FROM readings WHERE NOT isnan(V12) AND V12 > 1.2 * sqrt(3) * 230
UNION ALL
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'UV12' AS code, V12 AS value FROM readings WHERE NOT isnan(V12) AND V12 < 0.8 * sqrt(3) * 230
UNION ALL
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'OV23' AS code, V23 AS value FROM readings WHERE NOT isnan(V23) AND V23 > 1.2 * sqrt(3) * 230
UNION ALL
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'UV23' AS code, V23 AS value FROM readings WHERE NOT isnan(V23) AND V23 < 0.8 * sqrt(3) * 230
UNION ALL
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'OV31' AS code, V31 AS value FROM readings WHERE NOT isnan(V31) AND V31 > 1.2 * sqrt(3) * 230
UNION ALL
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'UV31' AS code, V31 AS value FROM readings WHERE NOT isnan(V31) AND V31 < 0.8 * sqrt(3) * 230
UNION ALL
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'F' AS code, F AS value FROM readings WHERE NOT isnan(F) AND (F < 45 OR F > 65)
