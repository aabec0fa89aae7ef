SELECT booking_ref, gross_sales, nights, adr FROM ${booking_sales}
