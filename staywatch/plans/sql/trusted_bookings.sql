SELECT booking_ref, client_id, client_ip, prior_by_client_ip AS prior_bookings, active_days,
    is_fraud, if(active_days IS NULL, 'no_login_history', 'trusted') AS reason
FROM ${labelled_with_priors}
WHERE prior_by_client_ip > 20 AND (active_days > 20 OR active_days IS NULL)
