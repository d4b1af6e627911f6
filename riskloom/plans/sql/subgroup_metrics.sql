-- Each run's test outcomes by the respondent's sex, age and income.
WITH $decided,
members AS (
    SELECT run_id, true_label, prediction,
        unnest(['sex', 'age', 'income']) AS attribute, unnest([sex, age, income]) AS x
    FROM decided JOIN survey_responses USING (response_id) WHERE split = 'test'
)
SELECT run_id, attribute, CASE WHEN isfinite(x) THEN x END AS answer, $outcome_counts, $rates
FROM members GROUP BY run_id, attribute, answer
