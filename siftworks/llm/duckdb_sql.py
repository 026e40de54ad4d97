"""DuckDB queries for the corpus job output columns that can be expressed in SQL."""

TEXT_MEASURES = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS five
    FROM placed QUALIFY place >= 5),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (SELECT doc_id, count(DISTINCT place - back) AS n FROM repeated, range(5) AS steps(back) GROUP BY doc_id),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    coalesce(lines.n, 0) AS n_dup_lines, coalesce(covered.n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN lines USING (doc_id)
"""

LICENSE_PHRASES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
labelled AS (
    SELECT doc_id, place, CASE
        WHEN [word, lead(word) OVER text] = ['cc', 'by'] THEN 'cc-by'
        WHEN [word, lead(word) OVER text, lead(word, 2) OVER text] = ['general', 'public', 'license'] THEN 'gpl'
        WHEN [word, lead(word) OVER text, lead(word, 2) OVER text] = ['all', 'rights', 'reserved'] THEN 'reserved'
        END AS label
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
found AS (
    SELECT doc_id, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM labelled WHERE label IS NOT NULL GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
    coalesce(labels, '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
"""
