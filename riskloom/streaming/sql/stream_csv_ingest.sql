-- The accepted and rejected lines of each file.
WITH $lines
SELECT file_name, count(*) FILTER (accepted) AS n_accepted,
    count(*) FILTER (NOT accepted) AS n_rejected,
    count(*) FILTER (accepted AND numbers[1] = 1) AS n_positive,
    avg(numbers[5]) FILTER (accepted) AS mean_bmi
FROM lines GROUP BY file_name
