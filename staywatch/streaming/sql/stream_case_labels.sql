SELECT b.booking_ref, first_ts, count(c.booking_ref) > 0 AS is_fraud,
    count(c.booking_ref) AS case_rows, min(c.created_date) AS first_case_date
FROM (
    SELECT booking_ref, min(booking_ts) AS first_ts
    FROM booking_log WHERE booking_ref IS NOT NULL GROUP BY booking_ref
) b
LEFT JOIN fraud_cases c ON c.booking_ref = b.booking_ref
GROUP BY b.booking_ref, first_ts
