WITH scored AS (
    SELECT is_fraud, 9 / (9 + greatest(min(lead_time_days), 0)) AS score
    FROM booking_log JOIN ${known_bookings} USING (booking_ref)
    WHERE lead_time_days IS NOT NULL
    GROUP BY booking_ref, is_fraud
), counts AS (
    SELECT CAST(t AS INTEGER) AS threshold_percent,
        (SELECT count(*) FROM scored WHERE is_fraud AND score > t / 100) AS tp,
        (SELECT count(*) FROM scored WHERE NOT is_fraud AND score > t / 100) AS fp,
        (SELECT count(*) FROM scored WHERE is_fraud AND score <= t / 100) AS fn,
        (SELECT count(*) FROM scored WHERE NOT is_fraud AND score <= t / 100) AS tn
    FROM range(5, 100, 5) AS thresholds (t)
)
SELECT *,
    coalesce(2 * (tp * tn - fp * fn) / nullif((tp + fp) * (fp + tn) + (tp + fn) * (fn + tn), 0), 0)
        AS kappa,
    coalesce((tp * tn - fp * fn)
        / nullif(sqrt(CAST(tp + fp AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc
FROM counts
