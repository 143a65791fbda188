-- Readings of the last week before 2025-06-15: 2025-06-08 through all of 2025-06-15.
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, V1N, V2N, V3N, V12, V23, V31, A1, A2, A3, AN, PF1, PF2, PF3, PFSYS, P1, P2, P3, PSYS, QSYS, SSYS, F, PHASE_SEQ, kWh1_imp, kWh2_imp, kWh3_imp, kWhSYS_imp, kWhSYS_exp, kWhSYS_BIL, kVAh1_L_imp, kVAh1_C_imp, kVAh2_L_imp, kVAh2_C_imp, kVAh3_L_imp, kVAh3_C_imp, kVAhSYS_L_imp, kVAhSYS_C_imp
FROM readings
WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-06-08' AND DATE '2025-06-15'
