-- All responses, with non-finite answers replaced by the train split's mean, median or mode.
WITH $responses, $slots,
cells AS (
    SELECT slot, answers[slot + 1] AS x, count(*) OVER (PARTITION BY slot, x) AS frequency
    FROM responses, slots WHERE split = 'train' AND isfinite(answers[slot + 1])
),
chosen AS (
    SELECT slot,
        CASE WHEN feature = 'bmi' THEN avg(x)
             WHEN feature IN ('menthlth', 'physhlth') THEN quantile_disc(x, 0.5)
             ELSE first(x ORDER BY frequency DESC, x) END AS fill
    FROM slots LEFT JOIN cells USING (slot) GROUP BY slot, feature
),
filling AS (SELECT list(coalesce(fill, 0) ORDER BY slot) AS fills FROM chosen)
SELECT response_id, split,
    list_transform(answers, lambda x, i: CASE WHEN isfinite(x) THEN x ELSE fills[i] END)
        AS features,
    CAST(21 - len(list_filter(answers, lambda x: isfinite(x))) AS INT) AS n_filled
FROM responses, filling
