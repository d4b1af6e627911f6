-- The newest record of each study, algorithm and cluster size.
WITH $current_records
SELECT study_id, algorithm, num_vms, record_id, network_architecture, accuracy, auc_roc,
    weighted_precision, weighted_recall, weighted_f1, sensitivity, specificity,
    train_time, pred_time, confusion.tp, confusion.tn, confusion.fp, confusion.fn
FROM current_records
