WITH scores AS (
    SELECT 'amount' AS score_name, booking_ref, max(amount) AS score
    FROM payment_audit WHERE operation = 'Booking' GROUP BY booking_ref
    UNION ALL SELECT 'short_lead', booking_ref, -min(lead_time_days) FROM booking_log GROUP BY 2
    UNION ALL SELECT 'long_stay', booking_ref, max(length_of_stay) FROM booking_log GROUP BY 2
), ranked AS (
    SELECT score_name, is_fraud, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM scores JOIN ${known_bookings} USING (booking_ref)
    WHERE score IS NOT NULL
    WINDOW by_score AS (PARTITION BY score_name ORDER BY score)
)
SELECT score_name,
    count(*) FILTER (is_fraud) AS positives,
    count(*) FILTER (NOT is_fraud) AS negatives,
    (sum(mean_rank) FILTER (is_fraud) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM unnest(['amount', 'short_lead', 'long_stay']) AS names (score_name)
LEFT JOIN ranked USING (score_name)
GROUP BY score_name
