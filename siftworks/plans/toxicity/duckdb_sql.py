"""DuckDB reference queries that compute the toxicity jobs' expected results from the input tables."""

from siftworks.functions.duckdb_sql import trim_sql, words

_CONVERSATION = f"""trim({trim_sql("text")}, '"')"""

UTTERANCES = rf"""
WITH cut AS (
    SELECT text_id,
        string_split(regexp_replace({_CONVERSATION}, '[A-Z][a-z]+:', chr(65535) || '\0', 'g'), chr(65535)) AS pieces,
        [{trim_sql("piece")} FOR piece IN pieces IF {trim_sql("piece")} <> ''] AS kept
    FROM toxic_texts WHERE origin = 'conversation'
)
SELECT text_id, utt_idx, nullif(regexp_extract(utterance, '^([A-Z][a-z]+):', 1), '') AS speaker, utterance
FROM (SELECT text_id, (generate_subscripts(kept, 1) - 1)::INT AS utt_idx, unnest(kept) AS utterance FROM cut)
"""

IDENTITY_TERM_COUNTS = f"""
WITH texts AS (
    SELECT ' ' || array_to_string({words("text")}, ' ') || ' ' AS spaced,
        CASE
            WHEN origin = 'conversation' THEN coalesce(lower({trim_sql("toxic_flag")}) LIKE 's%', false)::INT
            WHEN 1 IN (misogynous, aggressiveness) THEN 1
            WHEN 0 IN (misogynous, aggressiveness) THEN 0
        END AS toxic
    FROM toxic_texts
), terms AS (
    SELECT term, ' ' || nullif(array_to_string({words("term")}, ' '), '') || ' ' AS phrase
    FROM lexicon WHERE kind = 'identity'
)
SELECT term, count(toxic) AS n_texts, count(*) FILTER (toxic = 1) AS n_toxic, avg(toxic) AS toxic_share
FROM terms LEFT JOIN texts ON contains(spaced, phrase) GROUP BY term
"""
