WITH old_log AS (SELECT * FROM booking_log WHERE booking_ts < DATE '2024-08-01'),
old_logins AS (SELECT * FROM login_events WHERE event_ts < DATE '2024-08-01'),
old_cases AS (SELECT * FROM fraud_cases WHERE created_date < DATE '2024-08-01'),
earlier AS (
    WITH booking_log AS (FROM old_log), login_events AS (FROM old_logins),
        fraud_cases AS (FROM old_cases)
    SELECT * FROM ${labelled_bookings}
)
SELECT n.booking_ref, n.booking_ts, n.client_id, n.is_fraud, n.failed_logins_24h, n.active_days,
    CASE WHEN o.booking_ref IS NULL THEN 'inserted'
        WHEN o IS DISTINCT FROM n THEN 'updated'
        ELSE 'unchanged' END AS change
FROM ${labelled_bookings} n LEFT JOIN earlier o ON o.booking_ref = n.booking_ref
