-- First and last reading per meter and the calendar days spanned.
SELECT meter_id,
       min(ts AT TIME ZONE 'UTC') AS first_ts,
       max(ts AT TIME ZONE 'UTC') AS last_ts,
       CAST(min(ts AT TIME ZONE 'UTC') AS DATE) AS first_day,
       CAST(max(ts AT TIME ZONE 'UTC') AS DATE) AS last_day,
       CAST(CAST(max(ts AT TIME ZONE 'UTC') AS DATE) - CAST(min(ts AT TIME ZONE 'UTC') AS DATE) + 1 AS INTEGER) AS days
FROM readings GROUP BY meter_id
