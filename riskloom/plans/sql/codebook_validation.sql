-- The finite answers that break their feature's rule in the codebook.
WITH $responses, $slots,
rules AS (FROM (SELECT * EXCLUDE (slot) FROM feature_codebook) JOIN slots USING (feature)),
checks AS (
    SELECT feature, response_id, answers[slot + 1] AS x,
        x < min_value AND NOT isnan(min_value) AS below,
        x > max_value AS above,
        x <> floor(x) AND kind <> 'measure' AS fractional
    FROM responses, rules WHERE isfinite(x)
)
SELECT feature, count(x) AS n_checked,
    count(*) FILTER (below) AS n_below,
    count(*) FILTER (above) AS n_above,
    count(*) FILTER (fractional) AS n_fractional,
    count(*) FILTER (below OR above OR fractional) AS n_invalid,
    min(response_id) FILTER (below OR above OR fractional) AS first_invalid_id
FROM rules LEFT JOIN checks USING (feature) GROUP BY feature
