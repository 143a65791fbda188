-- Inductive plus capacitive apparent-energy import per phase and system.
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts,
       CASE WHEN isnan(kVAh1_L_imp) OR isnan(kVAh1_C_imp) THEN NULL ELSE kVAh1_L_imp + kVAh1_C_imp END AS kVAh1_imp,
       CASE WHEN isnan(kVAh2_L_imp) OR isnan(kVAh2_C_imp) THEN NULL ELSE kVAh2_L_imp + kVAh2_C_imp END AS kVAh2_imp,
       CASE WHEN isnan(kVAh3_L_imp) OR isnan(kVAh3_C_imp) THEN NULL ELSE kVAh3_L_imp + kVAh3_C_imp END AS kVAh3_imp,
       CASE WHEN isnan(kVAhSYS_L_imp) OR isnan(kVAhSYS_C_imp) THEN NULL ELSE kVAhSYS_L_imp + kVAhSYS_C_imp END AS kVAhSYS_imp
FROM readings
