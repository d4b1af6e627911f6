-- The validation split, standardized by the moments of all usable responses.
WITH $usable,
basis AS (FROM usable),
$scaling
SELECT response_id, label, $standardized AS features FROM usable, scaling WHERE split = 'val'
