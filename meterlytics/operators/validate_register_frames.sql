-- Reject reason of each register frame.
SELECT meter_id, ts AT TIME ZONE 'UTC' AS ts, start_addr, function_code,
       CASE WHEN function_code >= 128 THEN 'exception'
            WHEN requested_words > 255 THEN 'too_many_words'
            WHEN len(words) <> requested_words THEN 'word_count' END AS reject_reason
FROM register_frames
