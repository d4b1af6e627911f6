-- For each distinct test score of a run, the rows of each class that reach it.
WITH $rankable
SELECT DISTINCT run_id, raw_score AS threshold,
    count(*) FILTER (true_label = 1) OVER reaching AS tp,
    count(*) FILTER (true_label = 0) OVER reaching AS fp,
    tp / nullif(sum(true_label) OVER (PARTITION BY run_id), 0) AS tpr,
    fp / nullif(sum(1 - true_label) OVER (PARTITION BY run_id), 0) AS fpr
FROM rankable WHERE split = 'test'
WINDOW reaching AS (PARTITION BY run_id ORDER BY raw_score DESC)
