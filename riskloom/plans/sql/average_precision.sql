-- The mean, over the positives, of the precision among the rows that score at least as high.
WITH $rankable,
precisions AS (
    SELECT *, avg(true_label) OVER (PARTITION BY run_id, split ORDER BY raw_score DESC) AS share
    FROM rankable
)
SELECT run_id, split, count(*) AS n_rows, count(*) FILTER (true_label = 1) AS n_positive,
    avg(true_label) AS prevalence, avg(share) FILTER (true_label = 1) AS average_precision
FROM precisions GROUP BY run_id, split
