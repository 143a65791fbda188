-- Device identity and configuration per meter and capture time.
WITH valid AS (
    SELECT * FROM register_frames
    WHERE function_code < 128 AND requested_words <= 255 AND len(words) = requested_words
),
fields(field, addr, n) AS (
    VALUES ('serial', 1280, 5), ('model', 1285, 1), ('meter_type', 1286, 1), ('firmware', 1287, 1), ('hardware', 1288, 1),
           ('tariff', 1291, 1), ('pri_sec', 1292, 1), ('error', 1293, 1), ('fsa', 1297, 1), ('wiring', 1298, 1),
           ('m_serial', 1304, 5), ('m_firmware', 1311, 1), ('m_hardware', 1312, 1)
),
vals AS (
    SELECT v.meter_id, v.ts AT TIME ZONE 'UTC' AS ts, f.field,
           CASE WHEN f.n = 5 THEN array_to_string(list_transform(v.words[f.addr - v.start_addr + 1 : f.addr - v.start_addr + 5],
                                   lambda w: chr(w >> 8) || chr(w & 255)), '')
                WHEN f.field IN ('firmware', 'hardware', 'm_firmware', 'm_hardware')
                THEN left(CAST(v.words[f.addr - v.start_addr + 1] AS VARCHAR), length(CAST(v.words[f.addr - v.start_addr + 1] AS VARCHAR)) - 2)
                     || '.' || right(CAST(v.words[f.addr - v.start_addr + 1] AS VARCHAR), 2)
                ELSE CAST(v.words[f.addr - v.start_addr + 1] AS VARCHAR) END AS value
    FROM valid v JOIN fields f ON f.addr >= v.start_addr AND f.addr + f.n <= v.start_addr + len(v.words)
),
info AS (
    SELECT meter_id, ts,
           max(value) FILTER (WHERE field = 'serial') AS serial,
           max(CASE WHEN field = 'model' AND value IN ('3', '6', '8', '10', '12') THEN CAST(value AS INTEGER) END) AS model,
           max(CASE WHEN field = 'meter_type' AND value IN ('0', '1', '2') THEN CAST(value AS INTEGER) END) AS meter_type,
           max(value) FILTER (WHERE field = 'firmware') AS firmware,
           max(value) FILTER (WHERE field = 'hardware') AS hardware,
           max(CASE WHEN field = 'tariff' AND value IN ('1', '2') THEN CAST(value AS INTEGER) END) AS tariff,
           max(CASE WHEN field = 'pri_sec' AND value IN ('0', '1') THEN CAST(value AS INTEGER) END) AS pri_sec,
           max(CASE WHEN field = 'error' AND value IN ('0', '1') THEN CAST(value AS INTEGER) END) AS error,
           max(CASE WHEN field = 'fsa' AND value IN ('0', '1', '2') THEN CAST(value AS INTEGER) END) AS fsa,
           max(CASE WHEN field = 'wiring' AND value IN ('1', '2', '3') THEN CAST(value AS INTEGER) END) AS wiring,
           max(value) FILTER (WHERE field = 'm_serial') AS m_serial,
           max(value) FILTER (WHERE field = 'm_firmware') AS m_firmware,
           max(value) FILTER (WHERE field = 'm_hardware') AS m_hardware
    FROM vals GROUP BY meter_id, ts
)
SELECT * FROM info
