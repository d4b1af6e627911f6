-- Each feature's null, NaN and infinite values, and the responses that lack it alone.
WITH $responses, $slots,
cells AS (
    SELECT slot, answers[slot + 1] AS x,
        len(list_filter(answers, lambda a: a IS NULL OR isnan(a))) AS gaps
    FROM responses, slots
)
SELECT feature, slot,
    count(gaps) FILTER (x IS NULL) AS n_null,
    count(*) FILTER (isnan(x)) AS n_nan,
    count(*) FILTER (isinf(x)) AS n_infinite,
    count(*) FILTER (gaps = 1 AND (x IS NULL OR isnan(x))) AS n_sole,
    (n_null + n_nan) / nullif(count(gaps), 0) AS missing_share
FROM slots LEFT JOIN cells USING (slot) GROUP BY feature, slot
