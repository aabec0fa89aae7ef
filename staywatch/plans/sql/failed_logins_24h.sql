SELECT booking_ref, booking_ts, client_id,
    (SELECT count(*) FROM login_events
     WHERE error = '1' AND client_key = CAST(client_id AS VARCHAR)
        AND event_ts BETWEEN booking_ts - INTERVAL 24 HOUR AND booking_ts) AS failed_logins_24h
FROM ${log_with_clients}
