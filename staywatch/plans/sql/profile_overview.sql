WITH whole_rows AS (
    SELECT table_name, list(value ORDER BY column_name) AS content,
        count(*) FILTER (value IS NULL OR (data_type = 'DOUBLE' AND value LIKE '%nan')) AS missing
    FROM ${source_cells}
    GROUP BY table_name, row_id
), repeats AS (
    SELECT table_name, content, count(*) AS copies, sum(missing) AS missing
    FROM whole_rows GROUP BY table_name, content
)
SELECT table_name, CAST(sum(copies) AS BIGINT) AS row_count,
    CAST(max(len(content)) AS INTEGER) AS column_count,
    CAST(sum(missing) AS BIGINT) AS missing_cells,
    missing_cells / (row_count * column_count) AS missing_share,
    row_count - count(*) AS duplicate_rows, count(*) FILTER (copies > 1) AS duplicate_groups
FROM repeats
GROUP BY table_name
