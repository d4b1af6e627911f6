-- Predicted and observed risk in each tenth of the probability scale.
SELECT run_id, CAST(least(floor(10 * probability), 9) AS INT) AS band,
    count(*) AS n_rows, count(*) FILTER (true_label = 1) AS n_positive,
    avg(probability) AS mean_probability, avg(true_label) AS observed_rate,
    avg(pow(probability - true_label, 2)) AS brier
FROM scored_rows
WHERE split = 'test' AND true_label IN (0, 1)
  AND NOT isnan(probability) AND probability BETWEEN 0 AND 1
GROUP BY run_id, band
