-- Every booking in the log, labelled by the cases of any date.
SELECT booking_ref,
    EXISTS (SELECT 1 FROM fraud_cases c WHERE c.booking_ref = b.booking_ref) AS is_fraud
FROM (SELECT DISTINCT booking_ref FROM booking_log WHERE booking_ref IS NOT NULL) b
