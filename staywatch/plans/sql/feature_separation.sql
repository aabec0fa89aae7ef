WITH cells AS MATERIALIZED (SELECT * FROM ${feature_cells}),
ranked AS (
    SELECT c.column_name AS feature, label.value = 1 AS is_fraud,
        (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
    FROM cells c JOIN cells label ON label.row_id = c.row_id AND label.column_name = 'is_fraud'
    WHERE c.column_name != 'is_fraud'
    WINDOW by_value AS (PARTITION BY c.column_name ORDER BY c.value)
), areas AS (
    SELECT feature, count(*) FILTER (is_fraud) AS frauds,
        (sum(mean_rank) FILTER (is_fraud) - frauds * (frauds + 1) / 2)
            / nullif(frauds * (count(*) - frauds), 0) AS auc,
        abs(auc - 0.5) AS strength
    FROM ranked GROUP BY feature
)
SELECT feature, CAST(row_number() OVER (ORDER BY strength DESC, feature) AS INTEGER) AS rank,
    auc, strength
FROM areas
