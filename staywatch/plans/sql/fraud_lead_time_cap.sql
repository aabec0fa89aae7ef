WITH firsts AS (
    SELECT DISTINCT ON (booking_ref) booking_ref, booking_ts, lead_time_days, channel, is_fraud
    FROM ${labelled_versions}
    WHERE booking_ref IS NOT NULL
        AND CAST(booking_ts AS DATE) BETWEEN DATE '2023-08-01' AND DATE '2024-10-30'
    ORDER BY ALL
)
SELECT channel, cap, count(*) AS bookings, count(*) FILTER (lead_time_days > cap) AS over_cap,
    count(*) - count(lead_time_days) AS no_lead_time
FROM (SELECT *, max(lead_time_days) FILTER (is_fraud) OVER () AS cap FROM firsts)
GROUP BY channel, cap
