-- Readings projected onto the measures of phase 1.
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, V1N, A1, PF1, P1, kWh1_imp, kVAh1_L_imp, kVAh1_C_imp FROM readings
