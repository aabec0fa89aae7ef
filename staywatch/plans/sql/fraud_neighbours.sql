WITH points AS MATERIALIZED (
    SELECT DISTINCT ON (booking_ref) booking_ref,
        [lead_time_days, length_of_stay, CAST(risky_agency AS INTEGER), failed_logins_24h,
            CAST(risky_destination AS INTEGER), adr, price_gap_month, price_gap_year,
            price_gap_cluster, pay_missing, pay_later, pay_credit, pay_card] AS features
    FROM ${encoded_features}
    WHERE is_fraud
    ORDER BY booking_ref, price_gap_month, price_gap_year, price_gap_cluster
), distances AS (
    SELECT p.booking_ref, o.booking_ref AS neighbour_ref,
        list_distance(p.features, o.features) AS distance
    FROM points p JOIN points o ON o.booking_ref != p.booking_ref
)
SELECT booking_ref,
    CAST(row_number() OVER (PARTITION BY booking_ref ORDER BY round(distance, 9), neighbour_ref)
        AS INTEGER) AS rank,
    neighbour_ref, distance
FROM distances
QUALIFY rank <= 5
