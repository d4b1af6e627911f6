-- The share of positives for each whole-number answer, with all non-finite ones as null.
WITH $responses, $slots,
cells AS (SELECT feature, label, answers[slot + 1] AS x FROM responses, slots WHERE label IN (0, 1))
SELECT feature, CASE WHEN isfinite(x) THEN floor(x) END AS answer,
    count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive, avg(label) AS prevalence,
    avg(label) / (SELECT nullif(avg(label), 0) FROM cells) AS lift
FROM cells GROUP BY feature, answer
