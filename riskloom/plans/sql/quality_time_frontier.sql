-- The candidates for which no other of their study is as good in all three respects and differs.
WITH $current_records,
candidates AS (FROM current_records WHERE isfinite(auc_roc) AND seconds IS NOT NULL)
SELECT study_id, algorithm, num_vms, record_id, auc_roc, train_time
FROM candidates own
WHERE NOT EXISTS (
    FROM candidates
    WHERE study_id = own.study_id
      AND auc_roc >= own.auc_roc AND seconds <= own.seconds AND num_vms <= own.num_vms
      AND (auc_roc > own.auc_roc OR seconds < own.seconds OR num_vms < own.num_vms)
)
