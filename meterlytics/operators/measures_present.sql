-- Catalog measures held by the readings, with their count of values.
WITH counts AS (
    UNPIVOT (SELECT count(CASE WHEN NOT isnan(V1N) THEN 1 END) AS V1N,
       count(CASE WHEN NOT isnan(V2N) THEN 1 END) AS V2N,
       count(CASE WHEN NOT isnan(V3N) THEN 1 END) AS V3N,
       count(CASE WHEN NOT isnan(V12) THEN 1 END) AS V12,
       count(CASE WHEN NOT isnan(V23) THEN 1 END) AS V23,
       count(CASE WHEN NOT isnan(V31) THEN 1 END) AS V31,
       count(CASE WHEN NOT isnan(A1) THEN 1 END) AS A1,
       count(CASE WHEN NOT isnan(A2) THEN 1 END) AS A2,
       count(CASE WHEN NOT isnan(A3) THEN 1 END) AS A3,
       count(CASE WHEN NOT isnan(AN) THEN 1 END) AS AN,
       count(CASE WHEN NOT isnan(PF1) THEN 1 END) AS PF1,
       count(CASE WHEN NOT isnan(PF2) THEN 1 END) AS PF2,
       count(CASE WHEN NOT isnan(PF3) THEN 1 END) AS PF3,
       count(CASE WHEN NOT isnan(PFSYS) THEN 1 END) AS PFSYS,
       count(CASE WHEN NOT isnan(P1) THEN 1 END) AS P1,
       count(CASE WHEN NOT isnan(P2) THEN 1 END) AS P2,
       count(CASE WHEN NOT isnan(P3) THEN 1 END) AS P3,
       count(CASE WHEN NOT isnan(PSYS) THEN 1 END) AS PSYS,
       count(CASE WHEN NOT isnan(QSYS) THEN 1 END) AS QSYS,
       count(CASE WHEN NOT isnan(SSYS) THEN 1 END) AS SSYS,
       count(CASE WHEN NOT isnan(F) THEN 1 END) AS F,
       count(CASE WHEN NOT isnan(PHASE_SEQ) THEN 1 END) AS PHASE_SEQ,
       count(CASE WHEN NOT isnan(kWh1_imp) THEN 1 END) AS kWh1_imp,
       count(CASE WHEN NOT isnan(kWh2_imp) THEN 1 END) AS kWh2_imp,
       count(CASE WHEN NOT isnan(kWh3_imp) THEN 1 END) AS kWh3_imp,
       count(CASE WHEN NOT isnan(kWhSYS_imp) THEN 1 END) AS kWhSYS_imp,
       count(CASE WHEN NOT isnan(kWhSYS_exp) THEN 1 END) AS kWhSYS_exp,
       count(CASE WHEN NOT isnan(kWhSYS_BIL) THEN 1 END) AS kWhSYS_BIL,
       count(CASE WHEN NOT isnan(kVAh1_L_imp) THEN 1 END) AS kVAh1_L_imp,
       count(CASE WHEN NOT isnan(kVAh1_C_imp) THEN 1 END) AS kVAh1_C_imp,
       count(CASE WHEN NOT isnan(kVAh2_L_imp) THEN 1 END) AS kVAh2_L_imp,
       count(CASE WHEN NOT isnan(kVAh2_C_imp) THEN 1 END) AS kVAh2_C_imp,
       count(CASE WHEN NOT isnan(kVAh3_L_imp) THEN 1 END) AS kVAh3_L_imp,
       count(CASE WHEN NOT isnan(kVAh3_C_imp) THEN 1 END) AS kVAh3_C_imp,
       count(CASE WHEN NOT isnan(kVAhSYS_L_imp) THEN 1 END) AS kVAhSYS_L_imp,
       count(CASE WHEN NOT isnan(kVAhSYS_C_imp) THEN 1 END) AS kVAhSYS_C_imp FROM readings) ON COLUMNS(*) INTO NAME col VALUE "values"
)
SELECT d.api_no, d.csv_code, d.code, d.unit, c."values"
FROM measure_defs d
JOIN counts c ON c.col = CASE WHEN d.csv_code = 'kWh SYS_exp' THEN 'kWhSYS_exp' ELSE d.csv_code END
