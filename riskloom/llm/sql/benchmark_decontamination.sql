-- Every window of every item, looked up at every position of every document.
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
),
worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
sizes AS (SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE is_item AND words <> []),
windows AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest(list_transform(
            range(1, len(words) - size + 2),
            lambda place: array_to_string(words[place : place + size - 1], ' ')
        )) AS passage
    FROM worded, sizes WHERE NOT is_item OR size = least(len(words), 13)
),
hits AS (
    SELECT found.id, item.id AS item_id,
        unnest(range(found.start, found.start + found.size)) AS word
    FROM windows found JOIN windows item USING (passage) WHERE item.is_item AND NOT found.is_item
),
tallies AS (
    SELECT id, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN tallies USING (id) WHERE NOT is_item
