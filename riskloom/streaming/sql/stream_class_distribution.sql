-- The class counts of each interview month.
SELECT CAST(date_trunc('month', interviewed_at) AS DATE) AS month_start,
    count(*) FILTER (diabetes_binary = 1) AS n_positive,
    count(*) FILTER (diabetes_binary = 0) AS n_negative,
    count(*) - n_positive - n_negative AS n_other,
    count(*) FILTER (received_at > interviewed_at + INTERVAL 168 HOURS) AS n_late,
    n_positive / nullif(n_positive + n_negative, 0) AS prevalence
FROM survey_responses WHERE interviewed_at IS NOT NULL GROUP BY month_start
