WITH pairings AS (
    SELECT v.booking_ref, booking_ts, rate_class, product_type, channel, v.credential, application,
        creation_user, client_ip, if(checkrate_ts IS NULL, 'No Check Rate', '') AS no_check_rate,
        client_ip_country, source_market, destination_code, checkin,
        CAST(month(checkin) AS INTEGER) AS checkin_month, checkout, lead_time_days, length_of_stay,
        hotel_code, search_type, holder_name, holder_surname, status, hotel_currency, total_price,
        payment_data_required, rate_payment_type, room_price, client_reference, modification_flag,
        interface, confirmation_state, amount, currency, payment_type, username,
        coalesce(m.main_client_id, m.client_id) AS client_id, is_fraud
    FROM ${labelled_versions} v
    LEFT JOIN payment_audit p ON p.booking_ref = v.booking_ref AND p.operation = 'Booking'
    LEFT JOIN client_master m ON lower(m.credential) = lower(v.credential)
    WHERE v.booking_ref IS NOT NULL AND lead_time_days <= 302 AND (application = 'web' OR is_fraud)
        AND CAST(booking_ts AS DATE) BETWEEN DATE '2023-08-01' AND DATE '2024-10-30'
), bookings AS (
    SELECT DISTINCT ON (booking_ref) * FROM pairings ORDER BY ALL
), history AS (
    SELECT b.booking_ref,
        count(*) FILTER (error = '1' AND event_ts >= b.booking_ts - INTERVAL 24 HOUR) AS failures,
        count(DISTINCT CAST(event_ts AS DATE)) FILTER (error = '0' AND ip = b.client_ip) AS days
    FROM bookings b
    LEFT JOIN login_events ON client_key = CAST(b.client_id AS VARCHAR) AND event_ts <= b.booking_ts
    GROUP BY b.booking_ref
)
SELECT b.*, h.failures AS failed_logins_24h, u.user_first_seen, nullif(h.days, 0) - 1 AS active_days
FROM bookings b
JOIN history h ON h.booking_ref = b.booking_ref
LEFT JOIN ${user_first_seen} u ON u.creation_user = b.creation_user
