SELECT client_key, date_trunc('hour', event_ts) AS hour_start,
    count(*) FILTER (error = '1') AS failures, count(*) FILTER (error = '0') AS successes,
    max(event_ts) FILTER (error = '1') AS last_failure_ts
FROM login_events
WHERE client_key IS NOT NULL AND event_ts IS NOT NULL
GROUP BY 1, 2
HAVING failures > 0
