SELECT b.booking_ref, operator_id, username, amount, currency, payment_type,
    count(p.booking_ref) OVER (PARTITION BY b.booking_ref) AS payment_count
FROM ${known_bookings} b
LEFT JOIN (SELECT DISTINCT * FROM payment_audit WHERE operation = 'Booking') p
    ON p.booking_ref = b.booking_ref
