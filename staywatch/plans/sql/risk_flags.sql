SELECT booking_ref, booking_ts,
    coalesce(regexp_matches(upper(client_reference), '^(AGY|BDT|HOLIDAYS|ARAS)'), false)
        AS risky_agency,
    EXISTS (
        SELECT 1 FROM destinations
        WHERE destination_id = destination_code AND company = 'main'
            AND country_code IN ('AE', 'ID', 'MY', 'TH')
    ) AS risky_destination,
    if(checkrate_ts IS NULL, 'No Check Rate', '') AS no_check_rate
FROM booking_log
