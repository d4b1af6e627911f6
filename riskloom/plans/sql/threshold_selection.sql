-- The val probability with the greatest sensitivity plus specificity, and both rates on test.
WITH counted AS (
    FROM scored_rows
    WHERE true_label IN (0, 1) AND NOT isnan(probability) AND probability BETWEEN 0 AND 1
),
candidates AS (
    SELECT run_id, probability AS threshold,
        count(*) FILTER (true_label = 1) OVER run AS positives,
        count(*) FILTER (true_label = 0) OVER run AS negatives,
        count(*) FILTER (true_label = 1) OVER reaching AS caught,
        negatives - count(*) FILTER (true_label = 0) OVER reaching AS cleared
    FROM counted WHERE split = 'val'
    WINDOW run AS (PARTITION BY run_id), reaching AS (PARTITION BY run_id ORDER BY probability DESC)
),
chosen AS (
    FROM candidates WHERE positives > 0 AND negatives > 0
    QUALIFY row_number() OVER (
        PARTITION BY run_id ORDER BY caught * negatives + cleared * positives DESC, threshold DESC
    ) = 1
)
SELECT run_id, threshold,
    caught / positives AS val_sensitivity, cleared / negatives AS val_specificity,
    coalesce(avg(CAST(probability >= threshold AS INT)) FILTER (true_label = 1), 0)
        AS test_sensitivity,
    coalesce(avg(CAST(probability < threshold AS INT)) FILTER (true_label = 0), 0)
        AS test_specificity
FROM chosen LEFT JOIN (FROM counted WHERE split = 'test') USING (run_id) GROUP BY ALL
