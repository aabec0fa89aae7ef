SELECT DISTINCT ON (booking_ref)
    booking_ref, booking_ts AS first_ts, credential, hotel_code, lead_time_days,
    max(booking_ts) OVER (PARTITION BY booking_ref) AS last_ts,
    count(*) OVER (PARTITION BY booking_ref) AS log_rows
FROM booking_log
WHERE booking_ref IS NOT NULL AND booking_ts IS NOT NULL
ORDER BY ALL
