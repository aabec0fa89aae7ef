SELECT country_code, count(*) AS bookings, count(*) FILTER (is_fraud) AS fraud_bookings,
    fraud_bookings / bookings AS fraud_rate,
    row_number() OVER (ORDER BY fraud_bookings DESC, country_code) AS rank
FROM (
    SELECT DISTINCT booking_ref, country_code
    FROM booking_log JOIN destinations ON destination_id = destination_code
    WHERE company = 'main' AND country_code IS NOT NULL
) JOIN ${known_bookings} USING (booking_ref)
GROUP BY country_code
