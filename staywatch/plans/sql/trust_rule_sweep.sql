WITH bookings AS MATERIALIZED (SELECT * FROM ${labelled_with_priors}),
limits AS (
    SELECT after_bookings, unnest([5, 10, 20, 40, 80]) AS after_days
    FROM unnest([5, 10, 20, 40, 80]) AS choices (after_bookings)
)
SELECT after_bookings, after_days, count(booking_ref) AS hidden_bookings,
    count(*) FILTER (is_fraud) AS hidden_fraud,
    hidden_bookings / (SELECT greatest(count(*), 1) FROM bookings) AS booking_share,
    hidden_fraud / (SELECT greatest(count(*), 1) FROM bookings WHERE is_fraud) AS fraud_share
FROM limits
LEFT JOIN bookings
    ON prior_by_client_ip > after_bookings AND (active_days IS NULL OR active_days > after_days)
GROUP BY after_bookings, after_days
