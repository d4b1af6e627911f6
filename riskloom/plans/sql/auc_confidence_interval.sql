-- DeLong's interval, from each test row's share of the other class that it is rightly ordered with.
WITH $rankable,
placed AS (
    SELECT run_id, true_label,
        (sum(1 - true_label) OVER upward - sum(1 - true_label) OVER tied / 2)
            / nullif(sum(1 - true_label) OVER run, 0) AS negatives_below,
        (sum(true_label) OVER downward - sum(true_label) OVER tied / 2)
            / nullif(sum(true_label) OVER run, 0) AS positives_above
    FROM rankable WHERE split = 'test'
    WINDOW run AS (PARTITION BY run_id),
        tied AS (PARTITION BY run_id, raw_score),
        upward AS (PARTITION BY run_id ORDER BY raw_score),
        downward AS (PARTITION BY run_id ORDER BY raw_score DESC)
)
SELECT run_id, count(*) FILTER (true_label = 1) AS n_positive,
    count(*) FILTER (true_label = 0) AS n_negative,
    avg(negatives_below) FILTER (true_label = 1) AS auc_roc,
    sqrt(var_samp(negatives_below) FILTER (true_label = 1) / n_positive
        + var_samp(positives_above) FILTER (true_label = 0) / n_negative) AS std_error,
    greatest(auc_roc - 1.96 * std_error, 0) AS ci_low,
    least(auc_roc + 1.96 * std_error, 1) AS ci_high
FROM placed GROUP BY run_id HAVING n_positive >= 2 AND n_negative >= 2
