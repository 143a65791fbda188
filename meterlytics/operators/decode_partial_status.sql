-- Running flag of each partial counter from status word 0x517.
WITH valid AS (
    SELECT * FROM register_frames
    WHERE function_code < 128 AND requested_words <= 255 AND len(words) = requested_words
),
words AS (
    SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, max(words[1303 - start_addr + 1]) AS w
    FROM valid WHERE start_addr <= 1303 AND start_addr + len(words) >= 1304
    GROUP BY ALL
),
partial AS (
    SELECT csv_code, row_number() OVER (ORDER BY api_no) - 1 AS k FROM measure_defs WHERE group_name = 'partial'
)
SELECT w.meter_id, w.ts, p.csv_code, ((w.w >> p.k) & 1) = 1 AS running
FROM words w, partial p
