WITH cells AS (
    SELECT * FROM (
        SELECT f.is_fraud AS fraud, l.application, f.payment_type
        FROM ${booking_features} f JOIN ${labelled_bookings} l USING (booking_ref)
    ) UNPIVOT (level FOR column_name IN (application, payment_type))
), counts AS (
    SELECT column_name, level, unnest([false, true]) AS is_fraud,
        unnest([count(*) FILTER (NOT fraud), count(*) FILTER (fraud)]) AS row_count
    FROM cells GROUP BY column_name, level
)
SELECT *, row_count / greatest(sum(row_count) OVER (PARTITION BY column_name, is_fraud), 1) AS share
FROM counts
