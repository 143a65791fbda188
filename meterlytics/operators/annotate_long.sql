-- Every stored value with its catalog alias and unit.
WITH long AS (
    SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'V1N' AS csv_code, V1N AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'V2N' AS csv_code, V2N AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'V3N' AS csv_code, V3N AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'V12' AS csv_code, V12 AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'V23' AS csv_code, V23 AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'V31' AS csv_code, V31 AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'A1' AS csv_code, A1 AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'A2' AS csv_code, A2 AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'A3' AS csv_code, A3 AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'AN' AS csv_code, AN AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'PF1' AS csv_code, PF1 AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'PF2' AS csv_code, PF2 AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'PF3' AS csv_code, PF3 AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'PFSYS' AS csv_code, PFSYS AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'P1' AS csv_code, P1 AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'P2' AS csv_code, P2 AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'P3' AS csv_code, P3 AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'PSYS' AS csv_code, PSYS AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'QSYS' AS csv_code, QSYS AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'SSYS' AS csv_code, SSYS AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'F' AS csv_code, F AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'PHASE_SEQ' AS csv_code, PHASE_SEQ AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'kWh1_imp' AS csv_code, kWh1_imp AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'kWh2_imp' AS csv_code, kWh2_imp AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'kWh3_imp' AS csv_code, kWh3_imp AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'kWhSYS_imp' AS csv_code, kWhSYS_imp AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'kWhSYS_exp' AS csv_code, kWhSYS_exp AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'kWhSYS_BIL' AS csv_code, kWhSYS_BIL AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'kVAh1_L_imp' AS csv_code, kVAh1_L_imp AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'kVAh1_C_imp' AS csv_code, kVAh1_C_imp AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'kVAh2_L_imp' AS csv_code, kVAh2_L_imp AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'kVAh2_C_imp' AS csv_code, kVAh2_C_imp AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'kVAh3_L_imp' AS csv_code, kVAh3_L_imp AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'kVAh3_C_imp' AS csv_code, kVAh3_C_imp AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'kVAhSYS_L_imp' AS csv_code, kVAhSYS_L_imp AS value FROM readings
    UNION ALL SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, 'kVAhSYS_C_imp' AS csv_code, kVAhSYS_C_imp AS value FROM readings
),
catalog AS (
    SELECT CASE WHEN csv_code = 'kWh SYS_exp' THEN 'kWhSYS_exp' ELSE csv_code END AS csv_code, code, unit FROM measure_defs
)
SELECT l.meter_id, l.ts, l.csv_code, c.code, c.unit, l.value
FROM long l JOIN catalog c USING (csv_code)
WHERE l.value IS NOT NULL AND NOT isnan(l.value)
