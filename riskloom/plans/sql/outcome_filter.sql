-- The positives that were predicted negative.
SELECT run_id, response_id, split, raw_score, probability
FROM scored_rows WHERE prediction = 0 AND true_label = 1
