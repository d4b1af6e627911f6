-- All usable responses, standardized by the moments of the train split.
WITH $usable,
basis AS (FROM usable WHERE split = 'train'),
$scaling
SELECT response_id, split, label, $standardized AS features FROM usable, scaling
