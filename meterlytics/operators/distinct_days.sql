-- Calendar days with at least one reading, per meter.
SELECT DISTINCT meter_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM readings
