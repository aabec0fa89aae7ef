SELECT month, count(*) AS bookings, count(*) FILTER (is_fraud) AS fraud_bookings,
    fraud_bookings / bookings AS fraud_rate
FROM (
    SELECT booking_ref, CAST(date_trunc('month', min(booking_ts)) AS DATE) AS month
    FROM booking_log WHERE booking_ts IS NOT NULL GROUP BY booking_ref
) JOIN ${known_bookings} USING (booking_ref)
GROUP BY month
