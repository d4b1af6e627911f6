-- Each response's index and one-hot block for five columns, by the train split's categories.
WITH $responses,
cells AS (
    SELECT response_id, split, 0 AS block, interview_mode AS word, NULL AS code FROM responses
    UNION ALL
    SELECT response_id, split, unnest([1, 2, 3, 4]), NULL, unnest([genhlth, age, education, income])
    FROM responses
),
categories AS (
    SELECT block, word, code,
        row_number() OVER (PARTITION BY block ORDER BY count(*) DESC, word, code) - 1 AS place
    FROM cells WHERE split = 'train' AND (word IS NOT NULL OR isfinite(code))
    GROUP BY block, word, code
),
widths AS (SELECT block, count(*) AS known FROM categories GROUP BY block),
indexed AS (
    SELECT response_id, cells.block, coalesce(known, 0) AS width,
        CAST(coalesce(place, known, 0) AS INT) AS place
    FROM cells
    LEFT JOIN widths USING (block)
    LEFT JOIN categories c ON c.block = cells.block
        AND c.word IS NOT DISTINCT FROM cells.word AND c.code IS NOT DISTINCT FROM cells.code
)
SELECT response_id,
    max(place) FILTER (block = 0) AS mode_index,
    max(place) FILTER (block = 1) AS genhlth_index,
    max(place) FILTER (block = 2) AS age_index,
    max(place) FILTER (block = 3) AS education_index,
    max(place) FILTER (block = 4) AS income_index,
    flatten(list(list_transform(range(width), lambda i: CAST(i = place AS DOUBLE)) ORDER BY block))
        AS encoded
FROM indexed GROUP BY response_id
