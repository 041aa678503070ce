WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w
    ) AS shingle
    FROM words
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR lead(word, 3) OVER w IS NOT NULL
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized AS a
    JOIN sized AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
    min(origin) AS component_id,
    (SELECT count(*) FROM links WHERE doc_id = reached.doc_id) AS n_links,
    min(origin) = doc_id AS kept
FROM reached
GROUP BY doc_id
