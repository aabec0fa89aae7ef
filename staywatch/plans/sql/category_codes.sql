SELECT column_name, value,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code,
    count(*) AS row_count
FROM (
    SELECT 'channel' AS column_name, channel AS value FROM booking_log
    UNION ALL SELECT 'destination_code', destination_code FROM booking_log
    UNION ALL SELECT 'payment_type', payment_type FROM payment_audit
)
GROUP BY column_name, value
