-- Maximal runs of consecutive reads with an alarm on.
WITH names(position, code) AS (
    VALUES
        (0, 'OV∑'),
        (1, 'OV1'),
        (2, 'OV2'),
        (3, 'OV3'),
        (4, 'UV∑'),
        (5, 'UV1'),
        (6, 'UV2'),
        (7, 'UV3'),
        (8, 'OV12'),
        (9, 'OV23'),
        (10, 'OV31'),
        (11, 'UV12'),
        (12, 'UV23'),
        (13, 'UV31'),
        (15, 'COM'),
        (16, 'UI3'),
        (17, 'UIN'),
        (24, 'OI∑'),
        (25, 'OI1'),
        (26, 'OI2'),
        (27, 'OI3'),
        (28, 'OIN'),
        (29, 'UI∑'),
        (30, 'UI1'),
        (31, 'UI2'),
        (32, 'F')
),
reads AS (
    SELECT f.meter_id, f.ts AT TIME ZONE 'UTC' AS ts, n.code, bool_or(f.bits[n.position + 1]) AS on_
    FROM coil_frames f, names n
    WHERE f.function_code < 128 AND len(f.bits) = 40
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id, code ORDER BY ts)
              - row_number() OVER (PARTITION BY meter_id, code, on_ ORDER BY ts) AS run
    FROM reads
)
SELECT meter_id, code, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS reads
FROM numbered WHERE on_ GROUP BY meter_id, code, run
