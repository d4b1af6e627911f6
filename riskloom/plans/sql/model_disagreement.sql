-- Every two runs of an experiment, compared on the test responses that both scored.
WITH $decided,
votes AS (
    SELECT run_id, response_id, prediction, prediction = true_label AS correct
    FROM decided WHERE split = 'test'
    QUALIFY row_number() OVER (
        PARTITION BY run_id, response_id ORDER BY scored_at DESC, prediction DESC, true_label DESC
    ) = 1
),
shared AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, a.prediction <> b.prediction AS differ,
        a.correct AS a_right, b.correct AS b_right
    FROM votes a JOIN votes b USING (response_id)
),
pairs AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, experiment_id
    FROM model_runs a JOIN model_runs b USING (experiment_id) WHERE a.run_id < b.run_id
)
SELECT run_a, run_b, experiment_id, count(differ) AS n_shared, count(*) FILTER (differ) AS n_differ,
    count(*) FILTER (a_right AND NOT b_right) AS only_a_right,
    count(*) FILTER (b_right AND NOT a_right) AS only_b_right,
    pow(only_a_right - only_b_right, 2) / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM pairs LEFT JOIN shared USING (run_a, run_b) GROUP BY run_a, run_b, experiment_id
