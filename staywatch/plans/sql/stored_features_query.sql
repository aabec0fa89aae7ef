SELECT is_fraud, payment_type, count(*) AS row_count, count(DISTINCT booking_ref) AS bookings,
    avg(lead_time_days) AS mean_lead_time, avg(failed_logins_24h) AS mean_failed_logins,
    avg(adr) AS mean_adr
FROM ${booking_features}
GROUP BY is_fraud, payment_type
