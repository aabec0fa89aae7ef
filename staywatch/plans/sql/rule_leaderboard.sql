WITH flags AS (
    SELECT is_fraud, bool_or(risky_agency) AS risky_agency,
        bool_or(risky_destination) AS risky_destination,
        EXISTS (
            SELECT 1 FROM payment_audit p
            WHERE p.booking_ref = b.booking_ref AND operation = 'Booking'
                AND payment_type = 'PayWithCreditCard'
        ) AS card_payment
    FROM ${known_bookings} b JOIN ${risk_flags} USING (booking_ref)
    GROUP BY b.booking_ref, is_fraud
), verdicts AS (
    SELECT * FROM (
        SELECT *, risky_agency OR risky_destination OR card_payment AS any_rule,
            list_sum([risky_agency, risky_destination, card_payment]) >= 2 AS two_rules
        FROM flags
    ) UNPIVOT (flagged FOR rule IN
        (risky_agency, risky_destination, card_payment, any_rule, two_rules))
), counts AS (
    SELECT rule, count(*) FILTER (flagged AND is_fraud) AS tp,
        count(*) FILTER (flagged AND NOT is_fraud) AS fp,
        count(*) FILTER (NOT flagged AND is_fraud) AS fn
    FROM unnest(['risky_agency', 'risky_destination', 'card_payment', 'any_rule', 'two_rules'])
        AS names (rule)
    LEFT JOIN verdicts USING (rule)
    GROUP BY rule
)
SELECT rule, CAST(row_number() OVER (ORDER BY tp DESC, rule) AS INTEGER) AS rank, tp, fp, fn,
    tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM counts
