-- Absolute power factors, kW and kWh.
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts,
       abs(CASE WHEN isnan(PF1) THEN NULL ELSE PF1 END) AS abs_PF1,
       abs(CASE WHEN isnan(PF2) THEN NULL ELSE PF2 END) AS abs_PF2,
       abs(CASE WHEN isnan(PF3) THEN NULL ELSE PF3 END) AS abs_PF3,
       abs(CASE WHEN isnan(PFSYS) THEN NULL ELSE PFSYS END) AS abs_PFSYS,
       CASE WHEN isnan(PSYS) THEN NULL ELSE PSYS END / 1000 AS PSYS_kw,
       CASE WHEN isnan(kWhSYS_imp) THEN NULL ELSE kWhSYS_imp END / 1000 AS kWhSYS_imp_kwh
FROM readings
