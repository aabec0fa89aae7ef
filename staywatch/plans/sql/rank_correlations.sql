WITH pairs AS (
    SELECT 'gross_sales' AS column_a, 'room_nights' AS column_b, gross_sales AS a, room_nights AS b
    FROM sales_lines
    UNION ALL SELECT 'gross_sales', 'room_nights_all', gross_sales, room_nights_all FROM sales_lines
    UNION ALL SELECT 'room_nights', 'room_nights_all', room_nights, room_nights_all FROM sales_lines
), ranked AS (
    SELECT column_a, column_b,
        (rank() OVER by_a + count(*) OVER by_a) / 2 AS a,
        (rank() OVER by_b + count(*) OVER by_b) / 2 AS b
    FROM pairs
    WHERE a IS NOT NULL AND b IS NOT NULL
    WINDOW by_a AS (PARTITION BY column_a, column_b ORDER BY a),
        by_b AS (PARTITION BY column_a, column_b ORDER BY b)
)
SELECT column_a, column_b, count(*) AS row_count,
    if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS spearman
FROM ranked
GROUP BY column_a, column_b
