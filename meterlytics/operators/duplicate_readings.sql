-- Rows, repeated rows and conflicting timestamps per meter.
WITH variants AS (
    SELECT meter_id, ts, count(*) AS variants, sum(copies) AS rows
    FROM (SELECT meter_id, ts, V1N, V2N, V3N, V12, V23, V31, A1, A2, A3, AN, PF1, PF2, PF3, PFSYS, P1, P2, P3, PSYS, QSYS, SSYS, F, PHASE_SEQ, kWh1_imp, kWh2_imp, kWh3_imp, kWhSYS_imp, kWhSYS_exp, kWhSYS_BIL, kVAh1_L_imp, kVAh1_C_imp, kVAh2_L_imp, kVAh2_C_imp, kVAh3_L_imp, kVAh3_C_imp, kVAhSYS_L_imp, kVAhSYS_C_imp, count(*) AS copies FROM readings GROUP BY ALL)
    GROUP BY meter_id, ts
)
SELECT meter_id, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rows) - sum(variants) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE variants >= 2) AS conflicting_ts
FROM variants GROUP BY meter_id
