SELECT column_name, count(*) AS row_count, count(*) - count(value) AS missing_count,
    count(DISTINCT value) AS distinct_count, count(*) FILTER (value = 0) AS zero_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
    stddev_samp(value) AS stddev, median(value) AS median
FROM ${feature_cells}
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, count(*) AS row_count, count(*) - count(value) AS missing_count,
    count(DISTINCT value) AS distinct_count
FROM (SELECT booking_ref, CAST(booking_ts AS VARCHAR) AS booking_ts FROM ${encoded_features})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (booking_ref, booking_ts))
GROUP BY column_name
