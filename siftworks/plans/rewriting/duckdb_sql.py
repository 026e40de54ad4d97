"""DuckDB reference queries that compute the expected rewriting job results from the input tables."""

from siftworks.functions.duckdb_sql import (
    SPACE,
    WORD,
    hash_fraction_sql,
    trim_sql,
    words,
)

GATED_LABELS = f"""
SELECT output_id,
    CASE
        WHEN coalesce(name, '') = '' THEN 'unknown'
        WHEN name = 'LABEL_1' OR lower(name) = 'inclusiva' THEN 'inclusive'
        WHEN name = 'LABEL_0' OR lower(name) IN ('non_inclusiva', 'non inclusiva', 'non-inclusiva') THEN 'not_inclusive'
        ELSE lower(name)
    END AS canonical_label,
    canonical_label IN ('inclusive', 'not_inclusive') AS recognized,
    if(score IS NULL OR isnan(score) OR score < 0.6, 'not_pertinent', canonical_label) AS label,
    label = 'not_inclusive' AS needs_rewrite
FROM (SELECT *, {trim_sql("raw_label")} AS name FROM sentence_outputs)
"""

APPROVED_PAIRS = """
SELECT min(pair_id) AS pair_id, lang, non_inclusiva, coalesce(inclusiva_2, inclusiva) AS inclusiva, validazione,
    count(*) - 1 AS n_removed
FROM rewrite_pairs WHERE upper(validazione) = 'YES' GROUP BY ALL
"""

FIRST_REWRITES = """
SELECT pair_id, lang, non_inclusiva, inclusiva, count(*) OVER same - 1 AS n_removed
FROM rewrite_pairs WHERE non_inclusiva <> ''
WINDOW same AS (PARTITION BY lang, non_inclusiva)
QUALIFY pair_id = min(pair_id) OVER same
"""

SPLIT_LEAKAGE = f"""
WITH pairs AS (
    SELECT lang, {trim_sql("non_inclusiva")} AS a, {trim_sql("inclusiva")} AS b,
        {hash_fraction_sql("min(pair_id)::VARCHAR || 'pairs_v1'")} AS fraction
    FROM rewrite_pairs WHERE a NOT IN ('', 'nan', 'None') AND b NOT IN ('', 'nan', 'None') GROUP BY ALL
), texts AS (
    SELECT lang, text,
        list(CASE WHEN fraction < 0.2 THEN 'test' WHEN fraction < 0.28 THEN 'validation' ELSE 'train' END) AS splits
    FROM (SELECT lang, fraction, unnest([a, b]) AS text FROM pairs) GROUP BY lang, text
)
SELECT lang, split_a, split_b, count(*) FILTER (split_a IN splits) AS n_texts_a,
    count(*) FILTER (split_b IN splits) AS n_texts_b,
    count(*) FILTER (split_a IN splits AND split_b IN splits) AS n_shared
FROM (
    SELECT *, unnest(['train', 'train', 'validation']) AS split_a, unnest(['validation', 'test', 'test']) AS split_b
    FROM texts
) GROUP BY ALL
"""

_SCORED_PAIRS = f"""
SELECT output_id, o.lang, coalesce(drafts[1], '') AS candidate, inclusiva AS human
FROM sentence_outputs o JOIN rewrite_pairs USING (pair_id) WHERE {trim_sql("inclusiva")} <> ''
"""

CORPUS_BLEU = f"""
WITH tokenized AS (
    SELECT output_id, lang, unnest([true, false]) AS is_candidate,
        regexp_extract_all(unnest([candidate, human]), '{WORD}|[^{SPACE}]') AS tokens
    FROM ({_SCORED_PAIRS})
), runs AS (
    SELECT *, unnest([tokens[i:i + n - 1] FOR i IN range(1, len(tokens) - n + 2)]) AS run
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS n FROM tokenized)
), counted AS (
    SELECT lang, n, count(*) FILTER (is_candidate) AS made, least(made, count(*) FILTER (NOT is_candidate)) AS matched
    FROM runs GROUP BY lang, output_id, n, run
), precisions AS (
    SELECT lang, map(list(n), list(share)) AS shares
    FROM (SELECT lang, n, sum(matched) / sum(made) AS share FROM counted WHERE made > 0 GROUP BY ALL) GROUP BY lang
), lengths AS (
    SELECT lang, count(*) // 2 AS n_pairs, (sum(len(tokens)) FILTER (is_candidate))::BIGINT AS candidate_length,
        (sum(len(tokens)) FILTER (NOT is_candidate))::BIGINT AS reference_length
    FROM tokenized GROUP BY lang
)
SELECT lengths.*, coalesce(shares[1], 0) AS precision_1, coalesce(shares[2], 0) AS precision_2,
    coalesce(shares[3], 0) AS precision_3, coalesce(shares[4], 0) AS precision_4,
    if(candidate_length = 0, 0, least(1, exp(1 - reference_length / candidate_length))) AS brevity,
    100 * brevity * (precision_1 * precision_2 * precision_3 * precision_4) ** 0.25 AS bleu
FROM lengths LEFT JOIN precisions USING (lang)
"""

EMBEDDING_MATCH = f"""
WITH pairs AS ({_SCORED_PAIRS}), vectors AS (
    SELECT term, embedding::DOUBLE[] AS vector FROM lexicon
    WHERE len(embedding) = 16 AND len([x FOR x IN embedding IF isfinite(x)]) = 16
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), mine AS (
    SELECT output_id, list(vector) AS a
    FROM (SELECT output_id, unnest({words("candidate")}) AS term FROM pairs) JOIN vectors USING (term) GROUP BY ALL
), theirs AS (
    SELECT output_id, list(vector) AS b
    FROM (SELECT output_id, unnest({words("human")}) AS term FROM pairs) JOIN vectors USING (term) GROUP BY ALL
), matched AS (
    SELECT lang,
        coalesce(list_avg([list_max([list_cosine_similarity(x, y) FOR y IN b]) FOR x IN a]), 0) AS p,
        coalesce(list_avg([list_max([list_cosine_similarity(x, y) FOR x IN a]) FOR y IN b]), 0) AS r
    FROM pairs LEFT JOIN mine USING (output_id) LEFT JOIN theirs USING (output_id)
)
SELECT lang, count(*) AS n_pairs, avg(p) AS "precision", avg(r) AS recall,
    avg(if(p > 0 AND r > 0, 2 * p * r / (p + r), 0)) AS f1
FROM matched GROUP BY lang
"""
