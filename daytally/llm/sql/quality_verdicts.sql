WITH texts AS (
    SELECT
        doc_id, source,
        coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS content
    FROM words
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    FROM windows WHERE content IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated)
    GROUP BY doc_id
),
lines AS (
    SELECT *, trim(regexp_replace(
        regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[\x20\x09-\x0D]+', ' ', 'g'
    ), ' ') AS plain
    FROM (SELECT doc_id, source, unnest(lines) AS line FROM texts)
    WHERE plain <> ''
),
judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, plain) > least(
        100, greatest(3, 0.005::DOUBLE * count(DISTINCT doc_id) OVER (PARTITION BY source))
    ) AS frequent
    FROM lines
),
line_totals AS (
    SELECT
        doc_id,
        count(*) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (frequent) AS n_boilerplate_lines,
        sum(if(frequent, 0, length(plain))) / sum(length(plain)) AS kept_share
    FROM judged
    GROUP BY doc_id
),
measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_boilerplate_lines, 0) AS n_boilerplate_lines,
        coalesce(kept_share, 0) AS kept_share
    FROM texts
    LEFT JOIN repeats USING (doc_id)
    LEFT JOIN line_totals USING (doc_id)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND kept_share >= 0.5 AS kept,
    n_boilerplate_lines, kept_share,
    kept_share < 0.5 AS depleted
FROM measured
