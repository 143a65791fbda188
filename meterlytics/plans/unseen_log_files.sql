-- Landed log files whose basename the ledger has not recorded.
SELECT path, regexp_extract(path, '[^/]*$') AS basename
FROM log_files
WHERE regexp_extract(path, '[^/]*$') NOT IN (SELECT basename FROM ingest_ledger)
