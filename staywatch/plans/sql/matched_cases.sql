WITH firsts AS (
    SELECT DISTINCT ON (booking_ref) * FROM booking_log
    WHERE CAST(booking_ts AS DATE) BETWEEN DATE '2023-08-01' AND DATE '2024-10-30'
    ORDER BY ALL
)
SELECT c.booking_ref, c.created_date, f.* EXCLUDE (booking_ref),
    (SELECT min(replace(booking_id, '|', '-')) FROM sales_lines
     WHERE replace(booking_id, '|', '-') = c.booking_ref
        AND gross_flag = 'Gross' AND business_unit = 'B') AS sales_booking_id,
    coalesce(TRY_CAST(request AS JSON) ->> '$.body.xapplication', 'web') AS application
FROM fraud_cases c JOIN firsts f ON f.booking_ref = c.booking_ref
WHERE c.created_date BETWEEN DATE '2023-08-01' AND DATE '2024-10-30'
