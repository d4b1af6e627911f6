-- The four outcomes and three rates of each run and day.
WITH $decided
SELECT run_id, CAST(scored_at AS DATE) AS scored_day, $outcome_counts,
    (tp + tn) / count(*) AS accuracy,
    $rates
FROM decided GROUP BY run_id, scored_day
