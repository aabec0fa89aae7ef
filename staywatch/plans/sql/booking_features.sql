SELECT b.booking_ref, booking_ts, lead_time_days, coalesce(length_of_stay, 0) AS length_of_stay,
    coalesce(payment_type, '0') AS payment_type,
    coalesce(regexp_matches(upper(client_reference), '^(AGY|BDT|HOLIDAYS|ARAS)'), false)
        AS risky_agency,
    failed_logins_24h,
    EXISTS (
        SELECT 1 FROM destinations
        WHERE destination_id = destination_code AND company = 'main'
            AND country_code IN ('AE', 'ID', 'MY', 'TH')
    ) AS risky_destination,
    coalesce(g.adr, 0) AS adr, price_gap_month, price_gap_year, price_gap_cluster, is_fraud
FROM ${labelled_with_priors} b
JOIN ${price_gaps} g ON g.booking_ref = b.booking_ref
    AND g.hotel_code IS NOT DISTINCT FROM b.hotel_code
    AND g.checkin_month IS NOT DISTINCT FROM b.checkin_month
WHERE prior_by_client_ip <= 20 OR active_days <= 20
