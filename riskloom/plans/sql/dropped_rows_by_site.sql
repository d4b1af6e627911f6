-- Per site and year, the responses with a null or NaN answer and their effect on the prevalence.
WITH $responses,
flagged AS (
    SELECT *, len(list_filter(answers, lambda a: a IS NULL OR isnan(a))) > 0 AS dropped
    FROM responses
)
SELECT site_id, survey_year, count(*) AS n_rows, count(*) FILTER (dropped) AS n_dropped,
    n_dropped / n_rows AS dropped_share,
    avg(label) FILTER (label IN (0, 1)) AS prevalence_before,
    avg(label) FILTER (label IN (0, 1) AND NOT dropped) AS prevalence_after
FROM flagged GROUP BY site_id, survey_year
