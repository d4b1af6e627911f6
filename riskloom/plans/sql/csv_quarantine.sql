-- Every line that is not accepted, with the first reason that applies.
WITH $lines,
faults AS (
    SELECT *,
        list_position(list_transform(fields, lambda f, i: f <> '' AND numbers[i] IS NULL), true)
            AS first_word,
        list_position(fields, '') AS first_gap,
        CASE WHEN coalesce(trim(line_text, ' '), '') = '' THEN 'blank'
             WHEN fields[1] = 'Diabetes_binary' THEN 'header'
             WHEN len(fields) <> 22 THEN 'field_count'
             WHEN first_word > 0 THEN 'not_numeric'
             WHEN first_gap > 0 THEN 'missing'
             ELSE 'bad_label' END AS reason
    FROM lines WHERE NOT accepted
)
SELECT line_id, file_name, line_no, reason,
    CASE reason WHEN 'not_numeric' THEN first_word
                WHEN 'missing' THEN first_gap
                WHEN 'bad_label' THEN 1 END AS field_no,
    line_text
FROM faults
