WITH delays AS (
    SELECT CAST(min(created_date) - CAST(min(booking_ts) AS DATE) AS INTEGER) AS delay_days
    FROM (SELECT DISTINCT * FROM fraud_cases) JOIN booking_log USING (booking_ref)
    GROUP BY booking_ref
)
SELECT delay_days, count(*) AS fraud_bookings,
    (SELECT count(*) FROM delays d WHERE d.delay_days <= delays.delay_days)
        / (SELECT count(delay_days) FROM delays) AS confirmed_share
FROM delays
WHERE delay_days IS NOT NULL
GROUP BY delay_days
