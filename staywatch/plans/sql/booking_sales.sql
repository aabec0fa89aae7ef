-- Each booking's gross sales lines, summed.
SELECT *, if(nights != 0, CAST(gross_sales AS DOUBLE) / nights, 0) AS adr
FROM (
    SELECT replace(booking_id, '|', '-') AS booking_ref, count(*) AS line_count,
        CAST(sum(gross_sales) AS DECIMAL(28, 2)) AS gross_sales,
        CAST(if(sum(room_nights) = 0, sum(room_nights_all), sum(room_nights)) AS BIGINT) AS nights
    FROM sales_lines
    WHERE booking_id IS NOT NULL AND gross_flag = 'Gross' AND reference_date >= DATE '2023-01-01'
    GROUP BY 1
)
