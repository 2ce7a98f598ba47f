WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        * EXCLUDE (text),
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
    )
),
sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
),
windows AS (
    SELECT
        row_no, is_item, item_id, size, start, array_to_string(words[start:start + size - 1], ' ')
            AS passage
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM texts, sizes)
    WHERE NOT is_item OR size = least(len(words), 10)
),
hits AS (
    SELECT own.row_no, item.item_id, unnest(range(own.start, own.start + own.size)) AS place
    FROM windows own
    JOIN windows item USING (passage)
    WHERE item.is_item AND NOT own.is_item
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), ''))
        AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts
LEFT JOIN hits USING (row_no)
WHERE NOT is_item
GROUP BY row_no, doc_id, n_words
