SELECT prefix, count(*) AS bookings, count(*) FILTER (is_fraud) AS fraud_bookings,
    fraud_bookings / bookings AS fraud_rate,
    regexp_matches(prefix, '^(AGY|BDT|HOLIDAYS|ARAS)') AS listed
FROM (
    SELECT DISTINCT booking_ref, upper(regexp_extract(client_reference, '^[A-Za-z]+')) AS prefix
    FROM booking_log
) JOIN ${known_bookings} USING (booking_ref)
WHERE prefix != ''
GROUP BY prefix
