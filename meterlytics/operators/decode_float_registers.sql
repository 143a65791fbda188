-- Float-layout measures: two words, high first, as IEEE-754 binary32.
WITH valid AS (
    SELECT * FROM register_frames
    WHERE function_code < 128 AND requested_words <= 255 AND len(words) = requested_words
),
bits AS (
    SELECT v.meter_id, v.ts AT TIME ZONE 'UTC' AS ts, d.api_no, d.csv_code,
           CAST(v.words[d.float_addr - v.start_addr + 1] AS BIGINT) * 65536 + v.words[d.float_addr - v.start_addr + 2] AS b
    FROM valid v JOIN measure_defs d
      ON d.float_addr IS NOT NULL AND d.float_addr >= v.start_addr AND d.float_addr + 2 <= v.start_addr + len(v.words)
)
SELECT meter_id, ts, api_no, csv_code,
       CASE WHEN (b >> 23) & 255 = 255 THEN NULL
            WHEN (b >> 23) & 255 = 0 THEN (CASE WHEN b >> 31 = 1 THEN -1 ELSE 1 END) * (b & 8388607) * pow(2, -149)
            ELSE (CASE WHEN b >> 31 = 1 THEN -1 ELSE 1 END) * ((b & 8388607) + 8388608) * pow(2, ((b >> 23) & 255) - 150) END AS value
FROM bits
