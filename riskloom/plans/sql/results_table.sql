-- The newest readable file of each folder, algorithm and cluster size, with percentages.
WITH $readable_files
SELECT folder_id, algorithm, num_vms, file_id,
    num_vms || CASE WHEN num_vms = 1 THEN ' VM' ELSE ' VMs' END AS nodes,
    100 * TRY_CAST(CAST(doc -> 'accuracy' AS VARCHAR) AS DOUBLE) AS accuracy_pct,
    100 * TRY_CAST(CAST(doc -> 'auc_roc' AS VARCHAR) AS DOUBLE) AS auc_pct,
    100 * TRY_CAST(CAST(doc -> 'f1' AS VARCHAR) AS DOUBLE) AS f1_pct,
    TRY_CAST(CAST(doc -> 'train_time' AS VARCHAR) AS DOUBLE) AS train_time
FROM readable_files
QUALIFY row_number() OVER (
    PARTITION BY folder_id, algorithm, num_vms ORDER BY written_at DESC, file_id DESC
) = 1
