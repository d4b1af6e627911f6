-- The five responses with the smallest keys.
SELECT response_id, diabetes_binary, $features FROM survey_responses ORDER BY response_id LIMIT 5
