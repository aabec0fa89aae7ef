WITH scored AS (
    SELECT max(amount) AS threshold,
        EXISTS (SELECT 1 FROM fraud_cases c WHERE c.booking_ref = p.booking_ref) AS is_fraud
    FROM payment_audit p
    WHERE operation = 'Booking' AND booking_ref IS NOT NULL AND amount IS NOT NULL
    GROUP BY booking_ref
), counts AS (
    SELECT DISTINCT threshold,
        count(*) FILTER (is_fraud) OVER (ORDER BY threshold DESC) AS tp,
        count(*) FILTER (NOT is_fraud) OVER (ORDER BY threshold DESC) AS fp
    FROM scored
)
SELECT *, tp / (tp + fp) AS precision, tp / greatest(max(tp) OVER (), 1) AS recall FROM counts
