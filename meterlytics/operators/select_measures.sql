-- Readings projected onto V1N, PSYS, kWh1_imp and F.
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, V1N, PSYS, kWh1_imp, F FROM readings
