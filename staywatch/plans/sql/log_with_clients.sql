-- The log with the client behind each row's credential.
SELECT l.*,
    (SELECT min(coalesce(m.main_client_id, m.client_id)) FROM client_master m
     WHERE lower(m.credential) = lower(l.credential)) AS client_id
FROM booking_log l
