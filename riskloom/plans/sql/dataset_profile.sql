-- The rows of each label value, beside the shape of the table.
SELECT diabetes_binary, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER () AS row_share,
    CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows,
    CAST((SELECT count(*) FROM (DESCRIBE survey_responses)) AS INT) AS n_columns,
    21 AS n_features
FROM survey_responses GROUP BY diabetes_binary
