SELECT * EXCLUDE (payment_type),
    CAST(payment_type = '0' AS INTEGER) AS pay_missing,
    CAST(payment_type = 'BookNowPayLater' AS INTEGER) AS pay_later,
    CAST(payment_type = 'Credit' AS INTEGER) AS pay_credit,
    CAST(payment_type = 'PayWithCreditCard' AS INTEGER) AS pay_card
FROM ${booking_features}
