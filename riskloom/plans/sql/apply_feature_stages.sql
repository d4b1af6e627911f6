-- Each distinct request, filled by the train medians and standardized by the filled train split.
WITH $responses,
train AS (FROM responses WHERE split = 'train'),
medians AS (
    SELECT place, quantile_disc(answers[place], 0.5) FILTER (isfinite(answers[place])) AS fill
    FROM range(1, 22) places(place) LEFT JOIN train ON true GROUP BY place
),
filling AS (SELECT list(coalesce(fill, 0) ORDER BY place) AS fills FROM medians),
given AS (
    SELECT NULL AS request_id, answers AS raw FROM train
    UNION ALL
    SELECT DISTINCT request_id, [$features] FROM screening_requests
),
filled AS (
    SELECT *, list_transform(raw, lambda x, i: CASE WHEN isfinite(x) THEN x ELSE fills[i] END)
        AS answers
    FROM given, filling
),
basis AS (FROM filled WHERE request_id IS NULL),
$scaling
SELECT request_id, $standardized AS features,
    CAST(21 - len(list_filter(raw, lambda x: isfinite(x))) AS INT) AS n_filled
FROM filled, scaling WHERE request_id IS NOT NULL
