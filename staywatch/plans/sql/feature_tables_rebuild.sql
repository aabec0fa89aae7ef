WITH features AS (
    SELECT count(*) AS row_count, count(*) FILTER (is_fraud) AS fraud_rows FROM ${booking_features}
)
SELECT 'matched_cases' AS table_name, count(*) AS row_count, count(*) AS fraud_rows
FROM ${matched_cases}
UNION ALL SELECT 'labelled_bookings', count(*), count(*) FILTER (is_fraud) FROM ${labelled_bookings}
UNION ALL SELECT 'booking_features', row_count, fraud_rows FROM features
UNION ALL SELECT 'encoded_features', row_count, fraud_rows FROM features
UNION ALL SELECT 'balanced_sample', 5 * fraud_rows, fraud_rows FROM features
