"""DuckDB reference queries that compute the expected output of the bug jobs from the input tables."""

from siftworks.functions.duckdb_sql import (
    drift_tests_sql,
    hash_fraction_sql,
    trim_sql,
    words,
)

_PRODUCTS = """(
    'Core', 'Firefox', 'Toolkit', 'DevTools', 'WebExtensions', 'Firefox for Android',
    'Firefox Build System', 'External Software Affecting Firefox')"""

_ASSESSED_REPORTS = f"""
WITH parts AS (
    SELECT line_id, bug_id, product, coalesce(summary, '') AS summary,
        coalesce(nullif(description, ''), nullif(text, ''), nullif(short_desc, '')) AS body,
        [{trim_sql("c.text")} FOR c IN comments IF {trim_sql("c.text")} <> ''][1] AS comment,
        {trim_sql("product")} AS macro_component, {trim_sql("component")} AS area
    FROM bug_reports
)
SELECT line_id, bug_id, product, summary,
    {trim_sql("concat_ws(' ', nullif(summary, ''), body, left(comment, 1000))")} AS text,
    CASE WHEN macro_component IN {_PRODUCTS} AND area NOT IN ('', 'General', 'Untriaged', 'Foxfooding') THEN
        CASE macro_component || '::' || area
            WHEN 'Core::DOM: Core & HTML' THEN 'Core::DOM'
            WHEN 'Core::JavaScript Engine' THEN 'Core::JavaScript'
            WHEN 'Core::Printing: Output' THEN 'Core::Print'
            WHEN 'External Software Affecting Firefox::Other' THEN macro_component
            ELSE macro_component || '::' || area
        END
    END AS component,
    macro_component
FROM parts
"""

CONVERTED_REPORTS = (
    f"SELECT * FROM ({_ASSESSED_REPORTS}) WHERE text <> '' AND component IS NOT NULL"
)

CONVERSION_FUNNEL = f"""
SELECT count(*) AS n_read,
    count(*) FILTER (text = '') AS n_no_text,
    count(*) FILTER (text <> '' AND component IS NULL) AS n_no_label,
    count(*) FILTER (text <> '' AND component IS NOT NULL) AS n_kept
FROM ({_ASSESSED_REPORTS})
"""

SPLIT_REPORTS = f"""
SELECT *, if({hash_fraction_sql("coalesce(bug_id::VARCHAR, summary) || 'split_v1'")} < 0.2, 'test', 'train') AS split
FROM ({CONVERTED_REPORTS})
QUALIFY count(*) OVER (PARTITION BY component) >= 2
"""

_SPLITS = f"""
corpus AS ({SPLIT_REPORTS}),
train AS (FROM corpus WHERE split = 'train'),
test AS (FROM corpus WHERE split = 'test')
"""

SPLIT_PROFILE = f"""
SELECT split, count(*) AS n_rows,
    count(*) FILTER ({trim_sql("summary")} <> '') AS n_summary,
    count(*) FILTER ({trim_sql("text")} <> '') AS n_text,
    count(*) FILTER ({trim_sql("summary")} <> '' AND {trim_sql("text")} <> '') AS n_both,
    n_summary / n_rows AS summary_share, n_text / n_rows AS text_share, n_both / n_rows AS both_share,
    count(DISTINCT component) AS n_components
FROM ({SPLIT_REPORTS}) GROUP BY split
"""

LABEL_DISTRIBUTION = f"""
WITH {_SPLITS}, labelled AS (
    SELECT split, 'component' AS level, component AS label, line_id FROM corpus
    UNION ALL SELECT split, 'macro_component', macro_component, line_id FROM corpus
)
SELECT split, level, label, count(*) AS n_rows,
    (row_number() OVER (PARTITION BY split, level ORDER BY count(*) DESC, min(line_id)))::INT AS place
FROM labelled GROUP BY split, level, label
QUALIFY place <= 15 OR level = 'macro_component'
"""

HEAD_SAMPLE = f"""
SELECT split, (row_number() OVER (PARTITION BY split ORDER BY line_id))::INT AS row_no,
    line_id, bug_id, text, component
FROM ({SPLIT_REPORTS}) QUALIFY row_no <= 10000
"""

EXPECTATION_RESULTS = f"""
WITH {_SPLITS}, rules (rule, column_name, n_checked, observed) AS (
    SELECT 'not_null', 'bug_id', count(*), count(*) - count(bug_id) FROM train
    UNION ALL SELECT 'not_null', 'summary', count(*), count(*) - count(summary) FROM train
    UNION ALL SELECT 'not_null', 'text', count(*), count(*) - count(text) FROM train
    UNION ALL SELECT 'not_null', 'component', count(*), count(*) - count(component) FROM train
    UNION ALL SELECT 'not_null', 'product', count(*), count(*) - count(product) FROM train
    UNION ALL SELECT 'not_null', 'macro_component', count(*), count(*) - count(macro_component) FROM train
    UNION ALL SELECT 'unique', 'bug_id', count(bug_id), count(bug_id) FILTER (copies > 1)
        FROM (SELECT bug_id, count(*) OVER (PARTITION BY bug_id) AS copies FROM train)
    UNION ALL SELECT 'length', 'summary', count(summary),
        count(*) FILTER (length(summary) NOT BETWEEN 4 AND 300) FROM train
    UNION ALL SELECT 'length', 'text', count(text), count(*) FILTER (length(text) NOT BETWEEN 10 AND 20000) FROM train
    UNION ALL SELECT 'in_set', 'product', count(product), count(*) FILTER (product NOT IN {_PRODUCTS}) FROM train
    UNION ALL SELECT 'in_set', 'macro_component', count(macro_component),
        count(*) FILTER (macro_component NOT IN {_PRODUCTS}) FROM train
    UNION ALL SELECT 'distinct_count', 'component', count(component), count(DISTINCT component) FROM train
), judged AS (
    SELECT *, CASE
        WHEN rule = 'distinct_count' THEN observed >= 5
        WHEN rule = 'length' AND column_name = 'text' THEN 100 * observed <= n_checked
        ELSE observed = 0 END AS success
    FROM rules
)
SELECT *, (count(*) FILTER (success) OVER ())::INT AS n_passed, bool_and(success) OVER () AS suite_success
FROM judged
"""

INTEGRITY_FINDINGS = rf"""
WITH {_SPLITS}, measured AS (
    SELECT *, length(text) AS size,
        quantile_cont(length(text), 0.25) OVER () AS low, quantile_cont(length(text), 0.75) OVER () AS high,
        count(DISTINCT component) OVER (PARTITION BY text) AS labels
    FROM train
), checks (check_name, n_found) AS (
    SELECT 'duplicate_rows', count(*) - count(DISTINCT (bug_id, text, component)) FROM train
    UNION ALL SELECT 'conflicting_labels', count(*) FROM measured WHERE labels > 1
    UNION ALL SELECT 'null_ids', count(*) FROM train WHERE bug_id IS NULL
    UNION ALL SELECT 'special_only', count(*) FROM train WHERE NOT regexp_matches(text, '[\pL\pN]')
    UNION ALL SELECT 'length_outliers', count(*) FROM measured
        WHERE size < low - 1.5 * (high - low) OR size > high + 1.5 * (high - low)
    UNION ALL SELECT 'single_value_columns', (count(DISTINCT bug_id) = 1)::INT
        + (count(DISTINCT text) = 1)::INT + (count(DISTINCT component) = 1)::INT FROM train
)
SELECT *, (SELECT count(*) FROM train) AS n_rows, n_found = 0 AS passed FROM checks
"""

SPLIT_COMPARISON = f"""
WITH {_SPLITS}, shares AS (
    SELECT greatest(count(*) FILTER (split = 'train') / (SELECT count(*) FROM train), 0.0001) AS p,
        greatest(count(*) FILTER (split = 'test') / (SELECT count(*) FROM test), 0.0001) AS q
    FROM corpus GROUP BY component
), gaps AS (
    SELECT count(*) FILTER (split = 'train') OVER shorter / (SELECT count(*) FROM train)
        - count(*) FILTER (split = 'test') OVER shorter / (SELECT count(*) FROM test) AS gap
    FROM corpus WINDOW shorter AS (ORDER BY length(text))
)
SELECT (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM test) AS n_test,
    list_sort(array(SELECT component FROM train EXCEPT SELECT component FROM test)) AS labels_only_train,
    list_sort(array(SELECT component FROM test EXCEPT SELECT component FROM train)) AS labels_only_test,
    (SELECT count(*) FROM test ANTI JOIN train USING (component)) AS n_test_unknown,
    (SELECT count(*) FROM test SEMI JOIN train USING (text)) AS n_test_leaked,
    CASE WHEN count(DISTINCT split) = 2 THEN (SELECT sum((q - p) * ln(q / p)) FROM shares) END AS label_psi,
    CASE WHEN count(DISTINCT split) = 2 THEN (SELECT max(abs(gap)) FROM gaps) END AS length_ks
FROM corpus
"""

CLASS_WEIGHTS = f"""
SELECT component, (row_number() OVER (ORDER BY component) - 1)::INT AS label_id, count(*) AS n_rows,
    sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM ({SPLIT_REPORTS}) WHERE split = 'train' GROUP BY component
"""

_SEQUENCE_WORDS = r"""[
    piece FOR piece IN regexp_split_to_array(lower(text), '[ \t\n!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]')
    IF piece <> '']"""

WORD_VOCABULARY = f"""
SELECT word, (row_number() OVER (ORDER BY count(*) DESC, word) + 1)::INT AS word_id, count(*) AS n_occurrences
FROM (SELECT unnest({_SEQUENCE_WORDS}) AS word FROM ({SPLIT_REPORTS}) WHERE split = 'train')
GROUP BY word QUALIFY word_id < 30000
"""

WORD_SEQUENCES = f"""
WITH {_SPLITS}, pieces AS (
    SELECT line_id, unnest(listed) AS word, generate_subscripts(listed, 1) AS place
    FROM (SELECT line_id, {_SEQUENCE_WORDS} AS listed FROM corpus)
), encoded AS (
    SELECT line_id, list(coalesce(word_id, 1) ORDER BY place) AS ids
    FROM pieces LEFT JOIN ({WORD_VOCABULARY}) USING (word) GROUP BY line_id
)
SELECT line_id, split, label_id,
    list_reverse(list_resize(list_reverse(coalesce(ids, [])), 200, 0)) AS training_ids,
    list_resize(coalesce(ids, []), 200, 0) AS serving_ids
FROM corpus JOIN ({CLASS_WEIGHTS}) USING (component) LEFT JOIN encoded USING (line_id)
"""

_TEXT_VECTORS = f"""
WITH {_SPLITS}, extended AS (
    SELECT *, (SELECT list(term ORDER BY term) FROM lexicon WHERE kind = 'off_topic') AS off_topic FROM test
), texts AS (
    SELECT unnest(['plain', 'shifted']) AS scenario, true AS is_reference, line_id, text FROM train
    UNION ALL SELECT 'plain', false, line_id, text FROM test
    UNION ALL SELECT 'shifted', false, line_id, concat_ws(' ', text,
        array_to_string([off_topic[1 + (line_id + j) % len(off_topic)] FOR j IN range(4)], ' ')) FROM extended
), components AS (
    SELECT scenario, is_reference, line_id,
        (generate_subscripts(embedding, 1) - 1)::INT AS dimension, unnest(embedding)::DOUBLE AS number
    FROM (SELECT *, unnest({words("text")}) AS term FROM texts) JOIN lexicon USING (term)
)
SELECT scenario, is_reference, dimension, avg(number) AS value
FROM components WHERE isfinite(number) GROUP BY scenario, is_reference, line_id, dimension
"""

TEXT_DRIFT = drift_tests_sql(_TEXT_VECTORS)
