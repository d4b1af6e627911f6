-- The current record with the best finite AUC in each study.
WITH $current_records
SELECT study_id, count(*) OVER (PARTITION BY study_id) AS n_candidates,
    record_id, algorithm, num_vms, auc_roc
FROM current_records WHERE isfinite(auc_roc)
QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY auc_roc DESC, num_vms, record_id) = 1
