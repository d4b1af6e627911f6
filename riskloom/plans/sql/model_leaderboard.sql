-- Each current record's rank: one more than the number of its rivals that are strictly better.
WITH $current_records
SELECT study_id, num_vms, own.algorithm, own.record_id,
    CASE WHEN isfinite(own.auc_roc) THEN CAST(1 + count(*) FILTER (
        isfinite(rival.auc_roc) AND rival.auc_roc > own.auc_roc
    ) AS INT) END AS auc_rank,
    CASE WHEN isfinite(own.accuracy) THEN CAST(1 + count(*) FILTER (
        isfinite(rival.accuracy) AND rival.accuracy > own.accuracy
    ) AS INT) END AS accuracy_rank,
    CASE WHEN isfinite(own.weighted_f1) THEN CAST(1 + count(*) FILTER (
        isfinite(rival.weighted_f1) AND rival.weighted_f1 > own.weighted_f1
    ) AS INT) END AS f1_rank,
    CASE WHEN own.seconds IS NOT NULL
         THEN CAST(1 + count(*) FILTER (rival.seconds < own.seconds) AS INT) END AS time_rank,
    own.seconds / min(rival.seconds) AS time_vs_fastest
FROM current_records own JOIN current_records rival USING (study_id, num_vms)
GROUP BY study_id, num_vms, own.algorithm, own.record_id,
    own.auc_roc, own.accuracy, own.weighted_f1, own.seconds
