-- Each header field with the first type that fits all of its non-empty values.
WITH $archive,
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS cell
    FROM data_lines
),
kinds AS (
    SELECT file_name, field_no, count(*) AS n_values,
        bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) AS whole,
        CASE WHEN whole AND count(TRY_CAST(cell AS INT)) = count(*) THEN 'int'
             WHEN whole AND count(TRY_CAST(cell AS BIGINT)) = count(*) THEN 'bigint'
             WHEN bool_and(regexp_full_match(cell, $decimal) OR cell = 'NaN') THEN 'double'
        END AS data_type
    FROM cells WHERE cell <> '' GROUP BY file_name, field_no
),
named AS (
    SELECT file_name, generate_subscripts(names, 1) AS field_no, unnest(names) AS column_name
    FROM headers
)
SELECT file_name, CAST(field_no AS INT) AS field_no, column_name,
    coalesce(data_type, 'string') AS data_type, coalesce(n_values, 0) AS n_values
FROM named LEFT JOIN kinds USING (file_name, field_no)
