SELECT booking_ref, created_date,
    CASE WHEN booking_ref IS NULL THEN 'no_reference'
        WHEN (created_date BETWEEN DATE '2023-08-01' AND DATE '2024-10-30') IS NOT TRUE
            THEN 'case_outside_period'
        WHEN booking_ref IN (
            SELECT booking_ref FROM booking_log
            WHERE CAST(booking_ts AS DATE) BETWEEN DATE '2023-08-01' AND DATE '2024-10-30'
        ) THEN 'matched'
        WHEN booking_ref IN (SELECT booking_ref FROM booking_log) THEN 'booking_outside_period'
        WHEN booking_ref IN (
            SELECT replace(booking_id, '|', '-') FROM sales_lines
            WHERE gross_flag = 'Gross' AND business_unit = 'B'
        ) THEN 'sales_only'
        WHEN booking_ref IN (SELECT replace(booking_id, '|', '-') FROM sales_lines)
            THEN 'other_sales'
        ELSE 'unknown' END AS status
FROM fraud_cases
