SELECT *,
    CAST(if(is_fraud, 1000, 1) AS BIGINT) AS weight_1000,
    CAST(if(is_fraud, 10000, 1) AS BIGINT) AS weight_10000,
    count(*) OVER () - count(*) OVER (PARTITION BY is_fraud) AS weight_inverse
FROM ${known_bookings}
