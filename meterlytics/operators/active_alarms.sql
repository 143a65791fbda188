-- Alarms on in each valid coil read.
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
)
SELECT f.meter_id, f.ts AT TIME ZONE 'UTC' AS ts, CAST(n.position AS INTEGER) AS position, n.code
FROM coil_frames f, names n
WHERE f.function_code < 128 AND len(f.bits) = 40 AND f.bits[n.position + 1]
