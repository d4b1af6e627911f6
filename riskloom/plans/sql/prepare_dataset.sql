-- The accepted CSV lines, standardized together and then split.
WITH $lines,
basis AS (
    SELECT line_id, numbers[1] AS label, numbers[2:] AS answers,
        CAST('0x' || md5('42:' || line_id)[:8] AS BIGINT) % 10000 AS bucket
    FROM lines WHERE accepted
),
$scaling
SELECT line_id, $split AS split, label, $standardized AS features FROM basis, scaling
