WITH attempts AS (SELECT * FROM login_events WHERE client_key IS NOT NULL AND event_ts IS NOT NULL),
successes AS (
    SELECT client_key, event_ts AS success_ts,
        lag(event_ts, 1, TIMESTAMP '-infinity') OVER (PARTITION BY client_key ORDER BY event_ts)
            AS previous_ts
    FROM (SELECT DISTINCT client_key, event_ts FROM attempts WHERE error = '0')
)
SELECT s.client_key, success_ts, count(f.event_ts) AS failures, min(f.event_ts) AS first_failure_ts
FROM successes s
LEFT JOIN (SELECT * FROM attempts WHERE error = '1') f
    ON f.client_key = s.client_key AND f.event_ts > previous_ts AND f.event_ts <= success_ts
GROUP BY ALL
