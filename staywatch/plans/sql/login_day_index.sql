WITH logins AS (
    SELECT client_key, ip, event_ts, CAST(event_ts AS DATE) AS day
    FROM login_events WHERE error = '0' AND ip IS NOT NULL
)
SELECT client_key, ip, event_ts,
    (SELECT count(DISTINCT o.day) FROM logins o
     WHERE o.client_key IS NOT DISTINCT FROM l.client_key AND o.ip = l.ip
        AND o.day < coalesce(l.day, DATE 'infinity')) AS day_index
FROM logins l
