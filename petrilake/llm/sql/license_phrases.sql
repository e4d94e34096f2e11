-- The places of the exact licence phrases in each document.
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
), placed AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), phrases AS (
    SELECT row, place,
        CASE
            WHEN word IN ('mit', 'apache') AND lead(word) OVER w = 'license' THEN word
            WHEN [word, lead(word) OVER w, lead(word, 2) OVER w] = ['general', 'public', 'license']
                THEN 'gpl'
        END AS label
    FROM placed WINDOW w AS (PARTITION BY row ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT row, doc_id, len(words) AS n_words FROM split) LEFT JOIN phrases USING (row)
GROUP BY row, doc_id, n_words
