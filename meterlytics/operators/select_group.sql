-- Readings projected onto the real-time measures in catalog order.
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, V1N, V2N, V3N, V12, V23, V31, A1, A2, A3, AN, PF1, PF2, PF3, PFSYS,
       P1, P2, P3, PSYS, SSYS, QSYS, F, PHASE_SEQ
FROM readings
