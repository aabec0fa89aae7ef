WITH counts AS (SELECT * FROM ${agreement_metrics} WHERE threshold_percent IN (40, 45, 50)),
classes AS (
    SELECT threshold_percent, label,
        coalesce(correct / nullif(predicted, 0), 0) AS precision,
        coalesce(correct / nullif(support, 0), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        support,
        coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy
    FROM (
        SELECT *, 'Fraud' AS label, tp AS correct, tp + fp AS predicted, tp + fn AS support
        FROM counts
        UNION ALL SELECT *, 'No Fraud', tn, tn + fn, tn + fp FROM counts
    )
)
SELECT * FROM classes
UNION ALL
SELECT threshold_percent, 'macro avg', avg(precision), avg(recall), avg(f1),
    CAST(sum(support) AS BIGINT), accuracy
FROM classes GROUP BY threshold_percent, accuracy
UNION ALL
SELECT threshold_percent, 'weighted avg',
    sum(precision * support) / greatest(sum(support), 1),
    sum(recall * support) / greatest(sum(support), 1),
    sum(f1 * support) / greatest(sum(support), 1),
    CAST(sum(support) AS BIGINT), accuracy
FROM classes GROUP BY threshold_percent, accuracy
