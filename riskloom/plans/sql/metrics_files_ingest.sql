-- Every file with its typed members. Text keeps its quotes in JSON form, so it never casts.
WITH $readable_files
SELECT file_id, metric_files.folder_id,
    CASE WHEN doc IS NULL THEN 'corrupt' ELSE 'ok' END AS status, algorithm, num_vms,
    CASE WHEN json_type(doc, 'network_architecture') = 'VARCHAR'
         THEN doc ->> 'network_architecture' END AS network_architecture,
    TRY_CAST(CAST(doc -> 'accuracy' AS VARCHAR) AS DOUBLE) AS accuracy,
    TRY_CAST(CAST(doc -> 'auc_roc' AS VARCHAR) AS DOUBLE) AS auc_roc,
    TRY_CAST(CAST(doc -> 'precision' AS VARCHAR) AS DOUBLE) AS weighted_precision,
    TRY_CAST(CAST(doc -> 'recall' AS VARCHAR) AS DOUBLE) AS weighted_recall,
    TRY_CAST(CAST(doc -> 'f1' AS VARCHAR) AS DOUBLE) AS weighted_f1,
    TRY_CAST(CAST(doc -> 'sensitivity' AS VARCHAR) AS DOUBLE) AS sensitivity,
    TRY_CAST(CAST(doc -> 'specificity' AS VARCHAR) AS DOUBLE) AS specificity,
    TRY_CAST(CAST(doc -> 'train_time' AS VARCHAR) AS DOUBLE) AS train_time,
    TRY_CAST(CAST(doc -> 'pred_time' AS VARCHAR) AS DOUBLE) AS pred_time,
    CASE WHEN json_type(doc, '/confusion/TP') LIKE '%INT'
         THEN TRY_CAST(doc ->> '/confusion/TP' AS BIGINT) END AS tp,
    CASE WHEN json_type(doc, '/confusion/TN') LIKE '%INT'
         THEN TRY_CAST(doc ->> '/confusion/TN' AS BIGINT) END AS tn,
    CASE WHEN json_type(doc, '/confusion/FP') LIKE '%INT'
         THEN TRY_CAST(doc ->> '/confusion/FP' AS BIGINT) END AS fp,
    CASE WHEN json_type(doc, '/confusion/FN') LIKE '%INT'
         THEN TRY_CAST(doc ->> '/confusion/FN' AS BIGINT) END AS fn
FROM metric_files LEFT JOIN readable_files USING (file_id)
