WITH gaps AS (
    SELECT is_fraud, price_gap_cluster AS gap,
        ceil(max(price_gap_cluster) FILTER (NOT is_fraud) OVER ()) AS last_bin
    FROM ${booking_features}
), bins AS (
    SELECT CAST(least(floor(gap) + if(gap - floor(gap) >= 0.5, 1, 0), last_bin) AS BIGINT) AS bin,
        [count(*) FILTER (NOT is_fraud), count(*) FILTER (is_fraud)] AS counts
    FROM gaps
    WHERE last_bin >= 0 AND gap BETWEEN -0.5 AND last_bin + 0.5
    GROUP BY 1
)
SELECT unnest([false, true]) AS is_fraud, bin, CAST(bin AS DOUBLE) - 0.5 AS bin_start,
    CAST(bin AS DOUBLE) + 0.5 AS bin_end, unnest(counts) AS row_count
FROM bins
