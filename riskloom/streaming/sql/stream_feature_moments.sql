-- Each feature's moments over each survey year's complete responses.
WITH $responses, $slots
SELECT survey_year, feature, count(*) AS n_rows, avg(answers[slot + 1]) AS mean,
    coalesce(stddev_samp(answers[slot + 1]), 0) AS std
FROM responses, slots WHERE complete AND survey_year IS NOT NULL GROUP BY survey_year, feature
