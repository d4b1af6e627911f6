-- Pearson's statistic from the observed and expected count of every cell, empty ones included.
WITH $usable, $slots,
cells AS (
    SELECT slot, floor(answers[slot + 1]) AS answer, label FROM usable, slots WHERE split = 'train'
),
by_both AS (SELECT slot, answer, label, count(*) AS observed FROM cells GROUP BY ALL),
by_answer AS (SELECT slot, answer, count(*) AS n FROM cells GROUP BY ALL),
by_label AS (SELECT label, count(*) / sum(count(*)) OVER () AS share FROM cells GROUP BY label),
tests AS (
    SELECT slot, sum(pow(coalesce(observed, 0) - n * share, 2) / (n * share)) AS chi_square,
        (count(DISTINCT answer) - 1) * (count(DISTINCT label) - 1) AS freedom
    FROM (FROM by_answer, by_label) LEFT JOIN by_both USING (slot, answer, label) GROUP BY slot
),
ranked AS (
    SELECT feature, coalesce(chi_square, 0) AS statistic, coalesce(freedom, 0) AS dof,
        CAST(row_number() OVER (ORDER BY round(statistic, 6) DESC, slot) AS INT) AS feature_rank
    FROM slots LEFT JOIN tests USING (slot)
)
SELECT *, feature_rank <= 10 AS selected FROM ranked
