-- Half the summed absolute difference between the answer shares of requests and of train rows.
WITH $usable, $slots,
train AS (FROM usable WHERE split = 'train'),
requests AS (SELECT DISTINCT request_id, [$features] AS answers FROM screening_requests),
weighted AS (
    SELECT answers, 1 / count(*) OVER () AS weight FROM requests
    UNION ALL
    SELECT answers, -1 / count(*) OVER () FROM train
),
differences AS (
    SELECT feature,
        CASE WHEN isfinite(answers[slot + 1]) THEN floor(answers[slot + 1]) END AS answer,
        sum(weight) AS difference
    FROM weighted, slots GROUP BY feature, answer
)
SELECT feature, (SELECT count(*) FROM requests) AS n_requests, sum(abs(difference)) / 2 AS distance
FROM differences WHERE EXISTS (FROM requests) AND EXISTS (FROM train) GROUP BY feature
