-- All dated usable responses, standardized by the moments of the years before the newest.
WITH $usable,
basis AS (FROM usable WHERE survey_year < (SELECT max(survey_year) FROM usable)),
$scaling
SELECT response_id, survey_year, split, label, $standardized AS features
FROM usable, scaling WHERE survey_year IS NOT NULL
