SELECT is_fraud, bin, CAST(bin AS DOUBLE) - 0.5 AS bin_start, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY is_fraud) AS density
FROM (
    SELECT is_fraud, price_gap_cluster AS gap,
        CAST(floor(gap) + if(gap - floor(gap) >= 0.5, 1, 0) AS BIGINT) AS bin
    FROM ${booking_features}
)
WHERE gap >= -0.5
GROUP BY is_fraud, bin
