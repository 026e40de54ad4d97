"""DuckDB reference queries that compute the score jobs' expected output from the input tables."""

_RUN_KEYS = "task, model_name, run_no"
# Check NaN explicitly: Parquet statistics exclude it, and DuckDB skips range checks that the statistics satisfy.
_IS_PROBABILITY = "(prob BETWEEN 0 AND 1 AND NOT isnan(prob))"
_BINARY_SCORES = f"FROM model_scores WHERE truth IN (0, 1) AND {_IS_PROBABILITY}"

CURVE_POINTS = f"""
SELECT DISTINCT {_RUN_KEYS}, prob AS threshold,
    count(*) FILTER (truth = 1) OVER above AS tp, count(*) FILTER (truth = 0) OVER above AS fp,
    tp / nullif(sum(truth) OVER run, 0) AS tpr, fp / nullif(sum(1 - truth) OVER run, 0) AS fpr,
    tp / (tp + fp) AS "precision"
{_BINARY_SCORES}
WINDOW run AS (PARTITION BY {_RUN_KEYS}), above AS (run ORDER BY prob DESC)
"""

PROBABILITY_METRICS = f"""
WITH ranked AS (
    SELECT *, least(greatest(prob, 1e-15), 1 - 1e-15) AS clipped,
        rank() OVER (PARTITION BY {_RUN_KEYS} ORDER BY prob)
            + (count(*) OVER (PARTITION BY {_RUN_KEYS}, prob) - 1) / 2 AS mid_rank,
        avg(truth) OVER (PARTITION BY {_RUN_KEYS} ORDER BY prob DESC) AS precision_here
    {_BINARY_SCORES}
)
SELECT {_RUN_KEYS}, count(*) AS n, count(*) FILTER (truth = 1) AS n_positive,
    avg(((prob >= 0.5) = (truth = 1))::INT) AS accuracy, avg(-ln(if(truth = 1, clipped, 1 - clipped))) AS log_loss,
    avg((prob - truth) ** 2) AS brier,
    (avg(mid_rank) FILTER (truth = 1) - (n_positive + 1) / 2) / nullif(n - n_positive, 0) AS auc,
    CASE WHEN n_positive < n THEN avg(precision_here) FILTER (truth = 1) END AS average_precision
FROM ranked GROUP BY {_RUN_KEYS}
"""

CALIBRATION_BINS = f"""
SELECT {_RUN_KEYS}, len([edge FOR edge IN range(1, 10) IF prob > edge / 10])::INT AS bin_no,
    count(*) AS n, avg(prob) AS mean_prob, avg(truth) AS positive_share
{_BINARY_SCORES} GROUP BY ALL
"""

SOFT_VOTES = f"""
WITH latest AS (
    FROM model_scores WHERE {_IS_PROBABILITY}
    QUALIFY score_id = max(score_id) OVER (PARTITION BY task, run_no, model_name, example_id)
)
SELECT task, run_no, example_id, count(*)::INT AS n_models, avg(prob) AS mean_prob,
    (mean_prob > 0.5 + 1e-12)::INT AS predicted, arg_max_null(truth, score_id) AS truth
FROM latest GROUP BY task, run_no, example_id
"""

METRIC_REGISTRY = f"""
WITH latest AS ({_BINARY_SCORES} QUALIFY run_no = max(run_no) OVER (PARTITION BY task, model_name))
SELECT {_RUN_KEYS},
    count(*) FILTER (prob > 0.5 AND truth = 1) AS tp, count(*) FILTER (prob > 0.5 AND truth = 0) AS fp,
    count(*) FILTER (prob <= 0.5 AND truth = 1) AS fn, count(*) FILTER (prob <= 0.5 AND truth = 0) AS tn,
    (tp + tn) / count(*) AS accuracy, if(tp = 0, 0, tp / (tp + fp)) AS "precision",
    if(tp = 0, 0, tp / (tp + fn)) AS recall, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM latest GROUP BY {_RUN_KEYS}
"""

DECODED_SCORES = f"""
WITH checked AS (
    SELECT *, list_max(logits) AS top,
        coalesce(len(logits) > 0 AND len([x FOR x IN logits IF isfinite(x)]) = len(logits), false) AS has_logits
    FROM model_scores
)
SELECT score_id, {_RUN_KEYS}, truth, if(has_logits, list_position(logits, top) - 1, (prob > 0.5)::INT) AS predicted,
    if(has_logits, 1 / list_sum([exp(x - top) FOR x IN logits]), if(prob > 0.5, prob, 1 - prob)) AS confidence
FROM checked WHERE has_logits OR {_IS_PROBABILITY}
"""

_LABELLED = f"""
labelled AS (FROM ({DECODED_SCORES}) WHERE truth >= 0),
classes AS (SELECT DISTINCT {_RUN_KEYS}, unnest([truth, predicted]) AS class_no FROM labelled)
"""

CONFUSION_MATRICES = f"""
WITH {_LABELLED}
SELECT {_RUN_KEYS}, truth, predicted, count(score_id) AS n
FROM (SELECT * RENAME (class_no AS truth) FROM classes)
JOIN (SELECT * RENAME (class_no AS predicted) FROM classes) USING ({_RUN_KEYS})
LEFT JOIN labelled USING ({_RUN_KEYS}, truth, predicted)
GROUP BY ALL
"""

CLASS_REPORTS = f"""
WITH {_LABELLED}, measures AS (
    SELECT {_RUN_KEYS}, class_no, count(*) FILTER (truth = class_no) AS n,
        count(*) FILTER (truth = class_no AND predicted = class_no) AS hits,
        if(hits = 0, 0, hits / count(*) FILTER (predicted = class_no)) AS p, if(hits = 0, 0, hits / n) AS r,
        if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM classes JOIN labelled USING ({_RUN_KEYS}) GROUP BY {_RUN_KEYS}, class_no
)
SELECT {_RUN_KEYS}, class_no::VARCHAR AS label, n AS support, p AS "precision", r AS recall, f AS f1 FROM measures
UNION ALL SELECT {_RUN_KEYS}, 'macro', sum(n)::BIGINT, avg(p), avg(r), avg(f) FROM measures GROUP BY {_RUN_KEYS}
UNION ALL SELECT {_RUN_KEYS}, 'weighted', sum(n)::BIGINT, sum(n * p) / sum(n), sum(n * r) / sum(n), sum(n * f) / sum(n)
    FROM measures GROUP BY {_RUN_KEYS}
UNION ALL SELECT {_RUN_KEYS}, 'micro', sum(n)::BIGINT, sum(hits) / sum(n), sum(hits) / sum(n), sum(hits) / sum(n)
    FROM measures GROUP BY {_RUN_KEYS}
"""

BEST_MODELS = f"""
WITH candidates AS (
    SELECT {_RUN_KEYS}, max(support) AS n, max(f1) FILTER (label = 'macro') AS f1_macro,
        max(f1) FILTER (label = 'micro') AS accuracy
    FROM ({CLASS_REPORTS}) GROUP BY {_RUN_KEYS}
    QUALIFY run_no = max(run_no) OVER (PARTITION BY task, model_name)
), tied AS (
    SELECT *, (count(*) OVER (PARTITION BY task))::INT AS n_candidates FROM candidates
    QUALIFY f1_macro >= max(f1_macro) OVER (PARTITION BY task) - 1e-12
)
SELECT * FROM tied QUALIFY model_name = max(model_name) OVER (PARTITION BY task)
"""
