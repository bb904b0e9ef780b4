WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, coalesce(doc_id, 9223372036854775807) AS turn,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT line, turn, unnest(range(len(words) - 12)) AS place,
        unnest(list_transform(range(len(words) - 12),
            lambda i: array_to_string(words[i + 1 : i + 13], ' '))) AS phrase
    FROM texts
), removed AS (
    SELECT DISTINCT line, unnest(range(place, place + 13)) AS place
    FROM (SELECT * FROM windows QUALIFY turn > min(turn) OVER (PARTITION BY phrase))
), kept AS (
    SELECT line, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT line, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts)
    ANTI JOIN removed USING (line, place)
    GROUP BY line
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (line)
