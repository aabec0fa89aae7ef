WITH cells AS MATERIALIZED (
    SELECT * REPLACE (if(NOT isfinite(x), NULL, value) AS value, if(isfinite(x), x, NULL) AS x)
    FROM (
        SELECT *, if(data_type IN ('VARCHAR', 'DATE'), NULL, TRY_CAST(value AS DOUBLE)) AS x
        FROM ${source_cells}
        WHERE table_name IN ('sales_lines', 'payment_audit', 'price_stats')
    )
), pairs AS (
    SELECT a.table_name, a.column_name, abs(corr(a.x, b.x)) AS strength
    FROM cells a JOIN cells b USING (table_name, row_id)
    WHERE a.column_name != b.column_name AND a.x IS NOT NULL AND b.x IS NOT NULL
    GROUP BY a.table_name, a.column_name, b.column_name
    HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)
), measures AS (
    SELECT table_name, column_name, CAST(count(DISTINCT value) AS DOUBLE) AS constant,
        if(constant = count(*), constant, NULL) AS "unique",
        (count(*) - count(value)) / count(*) AS missing,
        if(data_type = 'VARCHAR' AND constant > 1, 1 - entropy(value) / log2(constant), NULL)
            AS imbalanced,
        count(*) FILTER (x = 0) / count(*) AS zeros,
        if(min(x) < max(x), abs(skewness(x)), NULL) AS skewed,
        (SELECT max(strength) FROM pairs p
         WHERE p.table_name = c.table_name AND p.column_name = c.column_name) AS correlated
    FROM cells c
    GROUP BY table_name, column_name, data_type
)
SELECT table_name, column_name, alert, measure
FROM measures
UNPIVOT (measure FOR alert IN (constant, "unique", missing, imbalanced, zeros, skewed, correlated))
WHERE if(alert = 'constant', measure = 1, measure > CASE alert
    WHEN 'unique' THEN 1 WHEN 'missing' THEN 0.01 WHEN 'imbalanced' THEN 0.5
    WHEN 'zeros' THEN 0.01 WHEN 'skewed' THEN 20 WHEN 'correlated' THEN 0.9 END)
