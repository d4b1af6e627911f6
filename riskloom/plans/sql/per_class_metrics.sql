-- Precision, recall and F1 of each class, and their means weighted by support.
WITH $decided,
classes AS (
    SELECT run_id, split, CAST(c AS VARCHAR) AS class_name,
        count(*) FILTER (true_label = c) AS support,
        count(*) FILTER (prediction = c) AS n_predicted,
        count(*) FILTER (true_label = c AND prediction = c) AS hits,
        coalesce(hits / nullif(n_predicted, 0), 0) AS precision_score,
        coalesce(hits / nullif(support, 0), 0) AS recall_score,
        coalesce(2 * hits / nullif(support + n_predicted, 0), 0) AS f1_score
    FROM decided, (VALUES (0), (1)) labels(c) GROUP BY run_id, split, c
)
SELECT * EXCLUDE (hits) FROM classes
UNION ALL
SELECT run_id, split, 'weighted', CAST(sum(support) AS BIGINT), CAST(sum(n_predicted) AS BIGINT),
    sum(precision_score * support) / sum(support),
    sum(recall_score * support) / sum(support),
    sum(f1_score * support) / sum(support)
FROM classes GROUP BY run_id, split
