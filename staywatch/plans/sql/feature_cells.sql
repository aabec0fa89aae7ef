-- One row per feature row and numeric column, with booleans as 0 and 1.
SELECT * FROM (
    SELECT row_number() OVER () AS row_id,
        CAST(COLUMNS(* EXCLUDE (booking_ref, booking_ts)) AS DOUBLE)
    FROM ${encoded_features}
) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
