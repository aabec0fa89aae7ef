WITH cells AS (
    SELECT 'lead_time_days' AS column_name, CAST(lead_time_days AS DOUBLE) AS x FROM booking_log
    UNION ALL SELECT 'length_of_stay', length_of_stay FROM booking_log
    UNION ALL SELECT 'amount', amount FROM payment_audit
    UNION ALL SELECT 'gross_sales', gross_sales FROM sales_lines
    UNION ALL SELECT 'room_nights', room_nights FROM sales_lines
)
SELECT column_name, count(x) AS value_count, count(*) FILTER (x = 0) AS zero_count,
    count(*) FILTER (x < 0) AS negative_count, min(x) AS min_value, max(x) AS max_value,
    avg(x) AS mean, stddev_samp(x) AS stddev, quantile_cont(x, 0.05) AS p05,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    quantile_cont(x, 0.95) AS p95, if(min(x) < max(x), skewness(x), NULL) AS skewness,
    if(min(x) < max(x), kurtosis(x), NULL) AS kurtosis
FROM cells
GROUP BY column_name
