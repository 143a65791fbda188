-- Per-meter count, mean, sample std, extremes and interpolated quartiles.
WITH long AS (
    SELECT meter_id, 'V1N' AS measure, CASE WHEN isnan(V1N) THEN NULL ELSE V1N END AS v FROM readings
    UNION ALL
    SELECT meter_id, 'PSYS', CASE WHEN isnan(PSYS) THEN NULL ELSE PSYS END FROM readings
    UNION ALL
    SELECT meter_id, 'F', CASE WHEN isnan(F) THEN NULL ELSE F END FROM readings
    UNION ALL
    SELECT meter_id, 'PF1', abs(CASE WHEN isnan(PF1) THEN NULL ELSE PF1 END) FROM readings
)
SELECT meter_id, measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY ALL
