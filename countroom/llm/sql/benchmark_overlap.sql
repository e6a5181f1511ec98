WITH texts AS (
    SELECT false AS is_item, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, NULL, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, row_no, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT coalesce(id::VARCHAR, '') AS item, least(len(words), 13) AS size,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))])
            AS passage
    FROM worded WHERE is_item AND len(words) > 0
), passages AS (
    SELECT row_no, size, unnest(range(1, len(words) - size + 2)) AS first_word,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
            AS passage
    FROM worded, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hit_words AS (
    SELECT row_no, item, unnest(range(first_word, first_word + size)) AS word
    FROM passages JOIN windows USING (size, passage)
), hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hit_words GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (row_no)
WHERE NOT is_item
