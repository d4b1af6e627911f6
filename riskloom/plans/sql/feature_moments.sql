-- Each feature's moments over the responses whose answers are all finite.
WITH $responses, $slots,
cells AS (SELECT slot, answers[slot + 1] AS x FROM responses, slots WHERE complete)
SELECT feature, slot, count(x) AS n_rows, avg(x) AS mean,
    CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_samp(x) END AS std,
    min(x) AS min_value, max(x) AS max_value
FROM slots LEFT JOIN cells USING (slot) GROUP BY feature, slot
