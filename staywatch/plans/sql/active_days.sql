SELECT booking_ref, booking_ts, client_id, client_ip,
    (SELECT nullif(count(DISTINCT CAST(event_ts AS DATE)), 0) - 1 FROM login_events
     WHERE error = '0' AND client_key = CAST(client_id AS VARCHAR) AND ip = client_ip
        AND event_ts <= booking_ts) AS active_days
FROM ${log_with_clients}
