SELECT booking_ref, booking_ts, application, creation_user, holder_name, holder_surname, status,
    hotel_currency, total_price, payment_data_required, rate_payment_type, room_price
FROM ${log_with_fields}
