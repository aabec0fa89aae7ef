-- Every cell of every source as text, with its column's type and the number of its row.
SELECT table_name, row_id, column_name, cell.data_type, cell.value
FROM (
    SELECT 'booking_log' AS table_name, * FROM (
        SELECT row_number() OVER () AS row_id,
            {'data_type': typeof(COLUMNS(*)), 'value': CAST(COLUMNS(*) AS VARCHAR)}
        FROM booking_log
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'fraud_cases' AS table_name, * FROM (
        SELECT row_number() OVER () AS row_id,
            {'data_type': typeof(COLUMNS(*)), 'value': CAST(COLUMNS(*) AS VARCHAR)}
        FROM fraud_cases
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'sales_lines' AS table_name, * FROM (
        SELECT row_number() OVER () AS row_id,
            {'data_type': typeof(COLUMNS(*)), 'value': CAST(COLUMNS(*) AS VARCHAR)}
        FROM sales_lines
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'payment_audit' AS table_name, * FROM (
        SELECT row_number() OVER () AS row_id,
            {'data_type': typeof(COLUMNS(*)), 'value': CAST(COLUMNS(*) AS VARCHAR)}
        FROM payment_audit
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'client_master' AS table_name, * FROM (
        SELECT row_number() OVER () AS row_id,
            {'data_type': typeof(COLUMNS(*)), 'value': CAST(COLUMNS(*) AS VARCHAR)}
        FROM client_master
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'login_events' AS table_name, * FROM (
        SELECT row_number() OVER () AS row_id,
            {'data_type': typeof(COLUMNS(*)), 'value': CAST(COLUMNS(*) AS VARCHAR)}
        FROM login_events
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'price_stats' AS table_name, * FROM (
        SELECT row_number() OVER () AS row_id,
            {'data_type': typeof(COLUMNS(*)), 'value': CAST(COLUMNS(*) AS VARCHAR)}
        FROM price_stats
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'destinations' AS table_name, * FROM (
        SELECT row_number() OVER () AS row_id,
            {'data_type': typeof(COLUMNS(*)), 'value': CAST(COLUMNS(*) AS VARCHAR)}
        FROM destinations
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
