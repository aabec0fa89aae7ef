WITH flags AS MATERIALIZED (
    SELECT row_id, column_name, CAST(value IS NULL AS INTEGER) AS missing
    FROM ${source_cells}
    WHERE table_name = 'booking_log'
)
SELECT a.column_name AS column_a, b.column_name AS column_b,
    count(*) FILTER (a.missing = 1) AS missing_a, count(*) FILTER (b.missing = 1) AS missing_b,
    count(*) FILTER (a.missing * b.missing = 1) AS missing_both,
    corr(a.missing, b.missing) AS correlation
FROM flags a JOIN flags b ON a.row_id = b.row_id AND a.column_name < b.column_name
GROUP BY 1, 2
HAVING least(missing_a, missing_b) > 0 AND greatest(missing_a, missing_b) < count(*)
