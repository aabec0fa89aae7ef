SELECT client_key, ip, count(*) AS logins, min(event_ts) AS first_login_ts,
    max(event_ts) AS last_login_ts, count(DISTINCT CAST(event_ts AS DATE)) - 1 AS active_days,
    active_days > 20 AS established
FROM login_events
WHERE error = '0' AND client_key IS NOT NULL AND ip IS NOT NULL AND event_ts IS NOT NULL
GROUP BY client_key, ip
