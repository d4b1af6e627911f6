-- The four outcomes and three rates of each run and split.
SELECT run_id, split, $outcome_counts,
    count(*) - tp - tn - fp - fn AS n_skipped,
    coalesce((tp + tn) / nullif(tp + tn + fp + fn, 0), 0) AS accuracy,
    $rates
FROM scored_rows GROUP BY run_id, split
