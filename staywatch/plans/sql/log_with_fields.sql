-- The log with the ten fields of its JSON documents.
SELECT * EXCLUDE (request_json, response_json, rate_json),
    request_json ->> '$.body.xapplication' AS application,
    request_json ->> '$.body.creationUser' AS creation_user,
    response_json ->> '$.body.holder.name' AS holder_name,
    response_json ->> '$.body.holder.surname' AS holder_surname,
    response_json ->> '$.body.status' AS status,
    response_json ->> '$.booking.hotel.currency' AS hotel_currency,
    CASE WHEN json_type(response_json, '$.booking.totalSellingRate') = 'DOUBLE'
        THEN regexp_replace(response_json ->> '$.booking.totalSellingRate', '\.0$', '')
        ELSE response_json ->> '$.booking.totalSellingRate' END AS total_price,
    rate_json ->> '$.hotel.paymentDataRequired' AS payment_data_required,
    rate_json ->> '$.hotel.rooms.rates.paymentType' AS rate_payment_type,
    CASE WHEN json_type(rate_json, '$.hotel.rooms.rates.roomPrice') = 'DOUBLE'
        THEN regexp_replace(rate_json ->> '$.hotel.rooms.rates.roomPrice', '\.0$', '')
        ELSE rate_json ->> '$.hotel.rooms.rates.roomPrice' END AS room_price
FROM (
    SELECT *,
        TRY_CAST(request AS JSON) AS request_json,
        TRY_CAST(response AS JSON) AS response_json,
        TRY_CAST(rate_response AS JSON) AS rate_json
    FROM booking_log
)
