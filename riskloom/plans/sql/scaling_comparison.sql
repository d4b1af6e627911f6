-- Each current multi-VM record against the one-VM record of its study and algorithm.
WITH $current_records
SELECT study_id, algorithm, run.num_vms,
    100 * (run.seconds - base.seconds) / base.seconds AS overhead_pct,
    base.seconds / run.seconds AS speedup,
    speedup / run.num_vms AS efficiency,
    CASE WHEN isfinite(run.accuracy) AND isfinite(base.accuracy)
         THEN run.accuracy - base.accuracy END AS accuracy_change,
    CASE WHEN isfinite(run.auc_roc) AND isfinite(base.auc_roc)
         THEN run.auc_roc - base.auc_roc END AS auc_change,
    CASE WHEN isfinite(run.weighted_f1) AND isfinite(base.weighted_f1)
         THEN run.weighted_f1 - base.weighted_f1 END AS f1_change
FROM current_records run JOIN current_records base USING (study_id, algorithm)
WHERE run.num_vms > 1 AND base.num_vms = 1
