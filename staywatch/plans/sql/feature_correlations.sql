WITH cells AS MATERIALIZED (SELECT * FROM ${feature_cells})
SELECT a.column_name AS column_a, b.column_name AS column_b,
    if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
        AS correlation
FROM cells a JOIN cells b USING (row_id)
GROUP BY 1, 2
