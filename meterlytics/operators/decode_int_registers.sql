-- Integer-layout measures: big-endian words, sign-magnitude when signed, over the divisor.
WITH valid AS (
    SELECT * FROM register_frames
    WHERE function_code < 128 AND requested_words <= 255 AND len(words) = requested_words
),
raw AS (
    SELECT v.meter_id, v.ts AT TIME ZONE 'UTC' AS ts, d.api_no, d.csv_code, d.signed, d.divisor, d.int_words,
           CAST(CASE d.int_words
                    WHEN 1 THEN v.words[d.int_addr - v.start_addr + 1]
                    WHEN 2 THEN v.words[d.int_addr - v.start_addr + 1] * 65536 + v.words[d.int_addr - v.start_addr + 2]
                    ELSE (CAST(v.words[d.int_addr - v.start_addr + 1] AS BIGINT) * 65536 + v.words[d.int_addr - v.start_addr + 2]) * 65536
                         + v.words[d.int_addr - v.start_addr + 3] END AS BIGINT) AS n
    FROM valid v JOIN measure_defs d
      ON d.int_addr >= v.start_addr AND d.int_addr + d.int_words <= v.start_addr + len(v.words)
)
SELECT meter_id, ts, api_no, csv_code,
       CASE WHEN signed AND n >= CAST(pow(2, 16 * int_words - 1) AS BIGINT)
            THEN -(n - CAST(pow(2, 16 * int_words - 1) AS BIGINT)) ELSE n END / divisor AS value
FROM raw
