SELECT booking_ref, booking_ts, client_id, client_ip, prior_by_client_ip, prior_by_client
FROM ${labelled_with_priors}
