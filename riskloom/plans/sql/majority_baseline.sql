-- Each run's accuracy beside that of always predicting its commoner class.
WITH $decided,
counts AS (
    SELECT run_id, split, count(*) AS n_rows, $outcome_counts FROM decided GROUP BY run_id, split
)
SELECT run_id, split, n_rows, CAST(tp + fn > tn + fp AS INT) AS majority_label,
    greatest(tp + fn, tn + fp) / n_rows AS baseline_accuracy,
    (tp + tn) / n_rows AS accuracy,
    tp + tn - greatest(tp + fn, tn + fp) AS extra_correct,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS balanced_accuracy
FROM counts
