WITH keyed AS (
    SELECT 'payment_audit' AS source, booking_ref AS lookup_key,
        count(DISTINCT (operator_id, username, amount, currency, payment_type)) AS variants,
        count(*) AS row_count
    FROM payment_audit WHERE operation = 'Booking' GROUP BY ALL
    UNION ALL
    SELECT 'client_master', lower(credential),
        count(DISTINCT [coalesce(main_client_id, client_id)]), count(*)
    FROM client_master GROUP BY ALL
    UNION ALL
    SELECT 'price_stats', hotel_code || '/' || arrival_month, count(DISTINCT p), count(*)
    FROM price_stats p GROUP BY ALL
)
SELECT * FROM keyed WHERE lookup_key IS NOT NULL AND variants > 1
