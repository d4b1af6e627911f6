-- The responses without a null or NaN answer.
WITH $responses
SELECT response_id, site_id, survey_year, interview_mode, diabetes_binary, $features, remarks
FROM responses WHERE len(list_filter(answers, lambda a: a IS NULL OR isnan(a))) = 0
