WITH cells AS (
    SELECT * FROM (
        SELECT booking_ts >= DATE '2024-08-01' AS recent,
            CAST(COLUMNS(* EXCLUDE (booking_ref, booking_ts, is_fraud)) AS DOUBLE)
        FROM ${encoded_features}
    ) UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (recent))))
), shares AS (
    SELECT feature,
        count(*) FILTER (NOT recent) OVER whole AS earlier_rows,
        count(*) FILTER (recent) OVER whole AS recent_rows,
        count(*) FILTER (NOT recent) OVER up_to_here / nullif(earlier_rows, 0) AS earlier_share,
        count(*) FILTER (recent) OVER up_to_here / nullif(recent_rows, 0) AS recent_share
    FROM cells
    WINDOW whole AS (PARTITION BY feature), up_to_here AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, earlier_rows, recent_rows, max(abs(recent_share - earlier_share)) AS drift
FROM shares
GROUP BY ALL
