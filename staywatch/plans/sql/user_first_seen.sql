SELECT creation_user, min(booking_ts) AS user_first_seen, count(DISTINCT booking_ref) AS bookings
FROM ${log_with_fields}
WHERE booking_ref IS NOT NULL AND creation_user IS NOT NULL
GROUP BY creation_user
