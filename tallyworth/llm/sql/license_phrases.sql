-- Per document, the places at which it names the MIT, Apache or General Public License.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, place - 1 AS start,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
                WHEN word = 'general' AND lead(word) OVER onward = 'public'
                     AND lead(word, 2) OVER onward = 'license' THEN 'gpl' END AS label
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (SELECT * FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, n_words
