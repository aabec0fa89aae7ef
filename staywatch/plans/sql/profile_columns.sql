WITH cells AS (
    SELECT column_name, value, count(value) OVER (PARTITION BY column_name, value) AS copies,
        if(data_type = 'VARCHAR', length(value), NULL) AS size,
        if(data_type IN ('DATE', 'TIMESTAMP'), TRY_CAST(value AS TIMESTAMP), NULL) AS moment
    FROM ${source_cells}
    WHERE table_name = 'booking_log'
)
SELECT column_name, count(*) - count(value) AS missing_count,
    count(DISTINCT value) AS distinct_count, count(*) FILTER (copies = 1) AS single_count,
    min(size) AS min_length, max(size) AS max_length, avg(size) AS mean_length,
    min(moment) AS earliest, max(moment) AS latest
FROM cells
GROUP BY column_name
