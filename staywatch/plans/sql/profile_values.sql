WITH counts AS (
    SELECT column_name, value, count(*) AS row_count,
        if(data_type = 'BIGINT', TRY_CAST(value AS BIGINT), NULL) AS number
    FROM ${source_cells}
    WHERE table_name = 'booking_log' AND value IS NOT NULL AND column_name IN ('credential',
        'client_ip', 'destination_code', 'hotel_code', 'lead_time_days', 'length_of_stay')
    GROUP BY column_name, data_type, value
), places AS (
    SELECT column_name, value, row_count,
        row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, number, value)
            AS frequent,
        row_number() OVER (PARTITION BY column_name ORDER BY number, value) AS smallest,
        row_number() OVER (PARTITION BY column_name ORDER BY number DESC, value DESC) AS largest
    FROM counts
)
SELECT column_name, kind, CAST(place AS INTEGER) AS rank, value, row_count
FROM places UNPIVOT (place FOR kind IN (frequent, smallest, largest))
WHERE place <= 10
