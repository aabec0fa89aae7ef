SELECT table_name, column_name,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
    count(*) AS row_count, count(*) - count(value) AS null_count
FROM ${source_cells}
GROUP BY ALL
