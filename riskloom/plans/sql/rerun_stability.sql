-- The spread of AUC and training time over all distinct records of a setup.
WITH runs AS (
    SELECT DISTINCT record_id, study_id, num_vms, algorithm, auc_roc,
        CASE WHEN isfinite(train_time) AND train_time > 0 THEN train_time END AS seconds
    FROM metric_records WHERE isfinite(auc_roc)
),
setups AS (
    SELECT study_id, num_vms, algorithm, count(*) AS n_runs, avg(auc_roc) AS mean_auc,
        max(auc_roc) - min(auc_roc) AS auc_spread, avg(seconds) AS mean_train_time,
        max(seconds) / min(seconds) AS time_ratio
    FROM runs GROUP BY ALL HAVING count(*) >= 2
)
SELECT *,
    CAST(rank() OVER (PARTITION BY study_id, num_vms ORDER BY auc_spread) AS INT) AS stability_rank
FROM setups
