SELECT used.credential, min(coalesce(m.main_client_id, m.client_id)) AS client_id,
    count(DISTINCT coalesce(m.main_client_id, m.client_id)) AS candidates, log_rows
FROM (
    SELECT lower(credential) AS credential, count(*) AS log_rows
    FROM booking_log WHERE credential IS NOT NULL GROUP BY 1
) used
LEFT JOIN client_master m ON lower(m.credential) = used.credential
GROUP BY used.credential, log_rows
