-- Every 50-byte string with the first document that holds it. A byte is two hexadecimal digits.
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
places AS (
    SELECT doc_id, unnest(range(len(digits) // 2)) AS place,
        unnest(list_transform(
            range(len(digits) // 2), lambda at_byte: substr(digits, 2 * at_byte + 1, 100)
        )) AS onward
    FROM texts
),
judged AS (
    SELECT doc_id, place, onward[:2] AS byte,
        len(onward) = 100 AND min(doc_id) OVER (PARTITION BY onward) < doc_id AS repeated
    FROM places
),
covered AS (
    SELECT *,
        bool_or(repeated) OVER (in_order ROWS 50 PRECEDING EXCLUDE CURRENT ROW) AS follows_removed,
        bool_or(repeated) OVER (in_order ROWS 49 PRECEDING) AS removed
    FROM judged WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
