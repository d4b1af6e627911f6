-- The first rows of each run's test ranking. A row counts with the share of positives in its tie.
WITH $rankable,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY raw_score DESC) AS place,
        count(*) OVER (PARTITION BY run_id) AS n,
        avg(true_label) OVER (PARTITION BY run_id, raw_score) AS chance
    FROM rankable WHERE split = 'test'
),
budgeted AS (
    SELECT *, 100 * place <= pct * n AS flagged
    FROM ranked, (VALUES (1), (5), (10), (20), (50)) shares(pct)
)
SELECT run_id, pct, min(raw_score) FILTER (flagged) AS threshold,
    count(*) FILTER (flagged) AS n_flagged,
    coalesce(sum(chance) FILTER (flagged), 0) AS n_found,
    n_found / nullif(sum(true_label), 0) AS sensitivity,
    n_found / nullif(n_flagged * avg(true_label), 0) AS lift
FROM budgeted GROUP BY run_id, pct
