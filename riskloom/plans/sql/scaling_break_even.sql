-- Speed-ups by digits of the data size, and the first size at which most of them exceed 1.
WITH $current_records,
sizes AS (
    SELECT algorithm, run.num_vms,
        CAST(len(CAST(run.dataset_rows AS VARCHAR)) AS INT) AS size_digits,
        count(*) AS n_pairs, count(*) FILTER (run.seconds < base.seconds) AS n_faster,
        median(base.seconds / run.seconds) AS median_speedup
    FROM current_records run JOIN current_records base USING (study_id, algorithm)
    WHERE run.num_vms > 1 AND base.num_vms = 1 AND run.dataset_rows > 0
      AND run.seconds IS NOT NULL AND base.seconds IS NOT NULL
    GROUP BY ALL
)
SELECT *, size_digits IS NOT DISTINCT FROM min(size_digits) FILTER (2 * n_faster > n_pairs)
    OVER (PARTITION BY algorithm, num_vms) AS break_even
FROM sizes
