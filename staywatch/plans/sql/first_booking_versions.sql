SELECT DISTINCT ON (booking_ref)
    booking_ref, booking_ts, credential, client_ip, hotel_code, checkin, lead_time_days,
    length_of_stay, modification_flag, count(*) OVER (PARTITION BY booking_ref) AS log_rows
FROM booking_log
WHERE booking_ref IS NOT NULL
    AND CAST(booking_ts AS DATE) BETWEEN DATE '2023-08-01' AND DATE '2024-10-30'
ORDER BY ALL
