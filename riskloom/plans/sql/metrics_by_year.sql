-- Each run's test quality by survey year, with unknown years as a group of their own.
WITH $decided,
dated AS (FROM decided LEFT JOIN survey_responses USING (response_id) WHERE split = 'test'),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, survey_year ORDER BY raw_score)
        + (count(*) OVER (PARTITION BY run_id, survey_year, raw_score) - 1) / 2 AS midrank
    FROM dated WHERE NOT isnan(raw_score)
),
areas AS (
    SELECT run_id, survey_year, $rank_sum_auc AS auc_roc FROM ranked GROUP BY run_id, survey_year
),
rates AS (
    SELECT run_id, survey_year, count(*) AS n_rows, count(*) FILTER (true_label = 1) AS n_positive,
        avg(CAST(prediction = true_label AS INT)) AS accuracy,
        coalesce(avg(prediction) FILTER (true_label = 1), 0) AS sensitivity
    FROM dated GROUP BY run_id, survey_year
)
SELECT r.*, auc_roc
FROM rates r
LEFT JOIN areas a ON a.run_id = r.run_id AND a.survey_year IS NOT DISTINCT FROM r.survey_year
