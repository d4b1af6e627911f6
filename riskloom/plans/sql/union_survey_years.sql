-- Each archived record, with every column taken from the field that its file's header names.
WITH $archive,
parsed AS (
    SELECT *, $numbers AS numbers,
        list_transform(names, lambda n:
            translate(n, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS folded
    FROM data_lines
)
SELECT line_id, survey_year,
    numbers[list_position(folded, 'diabetes_binary')] AS diabetes_binary,
    numbers[list_position(folded, 'highbp')] AS highbp,
    numbers[list_position(folded, 'highchol')] AS highchol,
    numbers[list_position(folded, 'cholcheck')] AS cholcheck,
    numbers[list_position(folded, 'bmi')] AS bmi,
    numbers[list_position(folded, 'smoker')] AS smoker,
    numbers[list_position(folded, 'stroke')] AS stroke,
    numbers[list_position(folded, 'heartdiseaseorattack')] AS heartdiseaseorattack,
    numbers[list_position(folded, 'physactivity')] AS physactivity,
    numbers[list_position(folded, 'fruits')] AS fruits,
    numbers[list_position(folded, 'veggies')] AS veggies,
    numbers[list_position(folded, 'hvyalcoholconsump')] AS hvyalcoholconsump,
    numbers[list_position(folded, 'anyhealthcare')] AS anyhealthcare,
    numbers[list_position(folded, 'nodocbccost')] AS nodocbccost,
    numbers[list_position(folded, 'genhlth')] AS genhlth,
    numbers[list_position(folded, 'menthlth')] AS menthlth,
    numbers[list_position(folded, 'physhlth')] AS physhlth,
    numbers[list_position(folded, 'diffwalk')] AS diffwalk,
    numbers[list_position(folded, 'sex')] AS sex,
    numbers[list_position(folded, 'age')] AS age,
    numbers[list_position(folded, 'education')] AS education,
    numbers[list_position(folded, 'income')] AS income
FROM parsed
