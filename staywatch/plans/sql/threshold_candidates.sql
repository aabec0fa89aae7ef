SELECT threshold, tp + fp AS flagged, precision, recall,
    row_number() OVER (ORDER BY precision DESC, threshold DESC) = 1 AS best
FROM ${precision_recall_curve}
WHERE recall > 0.8 AND precision >= 0.01
