-- Every log row with its application, and labelled by the cases of the period.
SELECT l.* REPLACE (coalesce(application, channel) AS application),
    EXISTS (
        SELECT 1 FROM fraud_cases c
        WHERE c.booking_ref = l.booking_ref
            AND c.created_date BETWEEN DATE '2023-08-01' AND DATE '2024-10-30'
    ) AS is_fraud
FROM ${log_with_fields} l
