-- Pearson's coefficient for every two of the features and the label.
WITH $usable, $slots,
variables AS (FROM slots UNION ALL SELECT 'diabetes_binary', 21),
observations AS (SELECT list_append(answers, label) AS x FROM usable)
SELECT a.feature AS column_a, b.feature AS column_b, count(x) AS n_rows,
    CASE WHEN min(x[a.slot + 1]) < max(x[a.slot + 1]) AND min(x[b.slot + 1]) < max(x[b.slot + 1])
         THEN corr(x[a.slot + 1], x[b.slot + 1]) END AS correlation
FROM variables a JOIN variables b ON a.slot < b.slot LEFT JOIN observations ON true
GROUP BY column_a, column_b
