-- The lines that have 22 fields and are no header, with a null for each field that is no number.
WITH $lines
SELECT line_id, file_name,
    numbers[1] AS diabetes_binary, numbers[2] AS highbp, numbers[3] AS highchol,
    numbers[4] AS cholcheck, numbers[5] AS bmi, numbers[6] AS smoker, numbers[7] AS stroke,
    numbers[8] AS heartdiseaseorattack, numbers[9] AS physactivity, numbers[10] AS fruits,
    numbers[11] AS veggies, numbers[12] AS hvyalcoholconsump, numbers[13] AS anyhealthcare,
    numbers[14] AS nodocbccost, numbers[15] AS genhlth, numbers[16] AS menthlth,
    numbers[17] AS physhlth, numbers[18] AS diffwalk, numbers[19] AS sex, numbers[20] AS age,
    numbers[21] AS education, numbers[22] AS income,
    CAST(len(list_filter(fields, lambda f: f <> '')) - list_count(numbers) AS INT) AS bad_fields
FROM lines
WHERE len(fields) = 22 AND fields[1] <> 'Diabetes_binary'
