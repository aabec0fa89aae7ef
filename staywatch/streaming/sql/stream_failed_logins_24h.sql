SELECT DISTINCT * FROM ${failed_logins_24h}
WHERE booking_ref IS NOT NULL AND booking_ts IS NOT NULL AND client_id IS NOT NULL
