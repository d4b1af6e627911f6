-- Every listed run with all figures of its test rows.
WITH $decided,
tested AS (FROM decided WHERE split = 'test'),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id ORDER BY raw_score)
        + (count(*) OVER (PARTITION BY run_id, raw_score) - 1) / 2 AS midrank
    FROM tested WHERE NOT isnan(raw_score)
),
areas AS (SELECT run_id, $rank_sum_auc AS auc_roc FROM ranked GROUP BY run_id),
counts AS (
    SELECT run_id, $outcome_counts,
        (tp + fn) / greatest(count(true_label), 1) AS positive_share,
        (tn + fp) / greatest(count(true_label), 1) AS negative_share
    FROM model_runs LEFT JOIN tested USING (run_id) GROUP BY run_id
)
SELECT run_id, algorithm, num_vms, network_architecture, train_time, pred_time, tp, tn, fp, fn,
    (tp + tn) / greatest(tp + tn + fp + fn, 1) AS accuracy,
    auc_roc,
    positive_share * tp / greatest(tp + fp, 1)
        + negative_share * tn / greatest(tn + fn, 1) AS weighted_precision,
    positive_share * tp / greatest(tp + fn, 1)
        + negative_share * tn / greatest(tn + fp, 1) AS weighted_recall,
    positive_share * 2 * tp / greatest(2 * tp + fp + fn, 1)
        + negative_share * 2 * tn / greatest(2 * tn + fp + fn, 1) AS weighted_f1,
    $rates
FROM model_runs JOIN counts USING (run_id) LEFT JOIN areas USING (run_id)
