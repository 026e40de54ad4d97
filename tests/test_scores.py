"""Tests for the jobs that evaluate stored classifier scores."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from siftworks.plans.scores import classes, duckdb_sql, probabilities
from tests.support import (
    INFINITY,
    NAN,
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    deliver,
    job_name,
    assign_ids,
    read_sample_rows,
    read_table_rows,
    binary_classification_metrics,
)

EDGE_CASE_SCORES = assign_ids(
    "score_id",
    [
        {"truth": 1, "prob": 0.0},
        {"truth": 1, "prob": 0.5, "example_id": 2},
        {"truth": 0, "prob": 1.0, "model_name": "b"},
        {"truth": 0, "prob": 1.0, "model_name": "b", "example_id": 2},
        {"truth": None, "prob": 0.1, "example_id": 3},
        {"truth": -1, "prob": 0.9, "example_id": 3, "model_name": "b"},
        {"truth": 1, "prob": NAN},
        {"truth": 1, "prob": 1.5, "run_no": 2},
        {"truth": 2, "logits": [1e300, 1e300, -1e300]},
        {"truth": 7, "logits": [1.0, None], "prob": 0.3, "example_id": 4},
        {"truth": 0, "logits": [INFINITY, 0.0]},
        {"truth": 0, "logits": []},
    ],
    task="odd",
    model_name="a",
    run_no=1,
    example_id=1,
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return deliver(
        tmp_path_factory.mktemp("scores"),
        model_scores=read_sample_rows("model_scores") + EDGE_CASE_SCORES,
    )


@pytest.fixture(scope="module")
def runs(data_dir):
    rows_by_run = defaultdict(list)
    for row in sorted(
        read_table_rows(data_dir, "model_scores"), key=lambda row: row["score_id"]
    ):
        if row["truth"] in (0, 1) and row["prob"] is not None and 0 <= row["prob"] <= 1:
            rows_by_run[row["task"], row["run_no"], row["model_name"]].append(row)
    return rows_by_run


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (probabilities.score_probability_metrics, duckdb_sql.PROBABILITY_METRICS),
        (probabilities.score_roc_pr_curves, duckdb_sql.CURVE_POINTS),
        (probabilities.score_calibration, duckdb_sql.CALIBRATION_BINS),
        (probabilities.score_soft_vote, duckdb_sql.SOFT_VOTES),
        (probabilities.metric_registry_upsert, duckdb_sql.METRIC_REGISTRY),
        (classes.score_decode, duckdb_sql.DECODED_SCORES),
        (classes.score_confusion_matrix, duckdb_sql.CONFUSION_MATRICES),
        (classes.score_class_report, duckdb_sql.CLASS_REPORTS),
        (classes.score_best_model, duckdb_sql.BEST_MODELS),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_pairwise_model_comparison_matches_reference(spark, data_dir, runs):
    latest = {
        run: {row["example_id"]: row for row in rows} for run, rows in runs.items()
    }
    expected = []
    for run_a, run_b in combinations(sorted(latest), 2):
        common_ids = latest[run_a].keys() & latest[run_b].keys()
        if run_a[:2] != run_b[:2] or not common_ids:
            continue
        probs, labels = (
            np.array([[latest[r][e][name] for e in common_ids] for r in (run_a, run_b)])
            for name in ("prob", "truth")
        )
        a_correct, b_correct = (probs >= 0.5) == labels
        n_only_a = int((a_correct & ~b_correct).sum())
        n_only_b = int((b_correct & ~a_correct).sum())
        chi2 = (
            (abs(n_only_a - n_only_b) - 1) ** 2 / (n_only_a + n_only_b)
            if n_only_a + n_only_b
            else 0.0
        )
        p_value = math.erfc(math.sqrt(chi2 / 2))
        expected.append(
            dict(zip(("task", "run_no", "model_a", "model_b"), (*run_a, run_b[2])))
            | {
                "n": len(common_ids),
                "only_a_right": n_only_a,
                "only_b_right": n_only_b,
                "chi2": chi2,
            }
            | {"p_value": p_value if p_value >= 1e-10 else 0.0}
            | {
                "correlation": (
                    float(np.corrcoef(probs)[0, 1])
                    if np.ptp(probs, axis=1).all()
                    else None
                )
            }
        )
    assert_same_rows(probabilities.score_model_pairs(spark, data_dir), expected)


def test_bootstrap_intervals_match_row_resampling(spark, data_dir, runs):
    actual = index_by_key(
        probabilities.score_bootstrap_intervals(spark, data_dir),
        "task",
        "run_no",
        "model_name",
        "metric",
    )
    assert len(actual) == 4 * len(runs)
    rng = np.random.default_rng(0)
    for run, rows in runs.items():
        labels, probs = (
            np.array([row[name] for row in rows]) for name in ("truth", "prob")
        )
        minority_count = min(labels.sum(), len(rows) - labels.sum())
        if minority_count == 0:
            assert (
                actual[*run, "auc"]["estimate"] is None
                and actual[*run, "brier"]["ci_low"] is None
            )
        if minority_count < 100:
            continue
        replicates = [
            binary_classification_metrics(labels[i], probs[i])
            for i in rng.integers(len(rows), size=(4000, len(rows)))
        ]
        for metric, estimate in binary_classification_metrics(labels, probs).items():
            values, row = [replicate[metric] for replicate in replicates], actual[
                *run, metric
            ]
            low, high = np.quantile(values, [0.025, 0.975])
            assert row["estimate"] == pytest.approx(estimate)
            expected = pytest.approx(
                [np.mean(values), low, high], abs=0.15 * (high - low)
            )
            assert [row["boot_mean"], row["ci_low"], row["ci_high"]] == expected


def test_registry_upsert_preserves_models_missing_from_later_run(spark, tmp_path):
    def upsert(batch_name, rows):
        scores = assign_ids("score_id", rows, task="t", example_id=1, truth=1)
        data_dir = deliver(tmp_path / batch_name, model_scores=scores)
        registry_df = probabilities.metric_registry_upsert(
            spark, data_dir, str(tmp_path / "registry")
        )
        return {row.model_name: (row.run_no, row.tp) for row in registry_df.collect()}

    first_run = [{"model_name": name, "run_no": 1, "prob": 0.9} for name in "ab"]
    upsert("first", first_run)
    second_run = [{"model_name": "a", "run_no": 2, "prob": 0.5}]
    assert (
        upsert("second", second_run)
        == upsert("second again", second_run)
        == {"a": (2, 0), "b": (1, 1)}
    )
    assert upsert("first again", first_run) == {"a": (2, 0), "b": (1, 1)}
    assert upsert("second rescored", [{**second_run[0], "prob": 0.9}]) == {
        "a": (2, 1),
        "b": (1, 1),
    }
