-- The usable responses with their answers as one list.
WITH $usable
SELECT response_id, label, answers AS features FROM usable
