SELECT booking_ref, line_count, gross_sales, nights, adr FROM ${booking_sales}
