-- The labelled bookings with the number of earlier ones by their client, and from its address.
SELECT *,
    count(*) OVER (PARTITION BY client_id, client_ip ORDER BY booking_ts, booking_ref
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_by_client_ip,
    count(*) OVER (PARTITION BY client_id ORDER BY booking_ts, booking_ref
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_by_client
FROM ${labelled_bookings}
