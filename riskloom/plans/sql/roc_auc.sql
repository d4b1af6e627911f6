-- The AUC of each run and split, from the rank sum of its positives.
WITH $rankable,
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, split ORDER BY raw_score)
        + (count(*) OVER (PARTITION BY run_id, split, raw_score) - 1) / 2 AS midrank
    FROM rankable
)
SELECT run_id, split, count(*) FILTER (true_label = 1) AS n_positive,
    count(*) FILTER (true_label = 0) AS n_negative, $rank_sum_auc AS auc_roc
FROM ranked GROUP BY run_id, split
