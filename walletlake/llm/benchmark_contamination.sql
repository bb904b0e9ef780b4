WITH texts AS (
    SELECT is_item, name, text, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id::VARCHAR AS name, coalesce(text, '') AS text FROM benchmark
          UNION SELECT false, NULL, coalesce(text, '') FROM documents)
), item_windows AS (
    SELECT name, least(len(words), 13) AS size,
        unnest(list_transform(range(greatest(len(words) - 12, 1)),
            lambda i: array_to_string(words[i + 1 : i + 13], ' '))) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), numbered AS (
    SELECT sha256(text) AS content, text, words FROM texts WHERE NOT is_item
), document_windows AS (
    SELECT content, size, unnest(range(len(words) - size + 1)) AS place,
        unnest(list_transform(range(len(words) - size + 1),
            lambda i: array_to_string(words[i + 1 : i + size], ' '))) AS phrase
    FROM numbered, (SELECT DISTINCT size FROM item_windows)
), hits AS (
    SELECT content, count(DISTINCT word) AS n_hit, count(DISTINCT name) AS n_items,
        string_agg(DISTINCT name, ',' ORDER BY name) AS names
    FROM (SELECT content, name, unnest(range(place, place + size)) AS word
          FROM document_windows JOIN item_windows USING (phrase, size))
    GROUP BY content
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(names, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM documents JOIN numbered ON numbered.text = coalesce(documents.text, '') LEFT JOIN hits USING (content)
