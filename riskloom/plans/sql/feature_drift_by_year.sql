-- Half the summed absolute difference between a year's answer shares and the first year's.
WITH $responses, $slots,
years AS (
    SELECT survey_year, count(*) AS n_rows, min(survey_year) OVER () AS base_year
    FROM responses WHERE survey_year IS NOT NULL GROUP BY survey_year
),
shares AS (
    SELECT survey_year, feature,
        CASE WHEN isfinite(answers[slot + 1]) THEN floor(answers[slot + 1]) END AS answer,
        count(*) / any_value(n_rows) AS share
    FROM responses JOIN years USING (survey_year), slots GROUP BY survey_year, feature, answer
),
differences AS (
    SELECT y.survey_year, feature, base_year, n_rows, answer,
        sum(CASE WHEN s.survey_year = base_year THEN -share ELSE share END) AS difference
    FROM years y JOIN shares s ON s.survey_year IN (y.survey_year, base_year)
    WHERE y.survey_year > base_year GROUP BY ALL
)
SELECT survey_year, feature, base_year, n_rows, sum(abs(difference)) / 2 AS distance
FROM differences GROUP BY ALL
