"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from siftworks.catalog import all_jobs
from siftworks.session import overridden
from tests.support import sample_dir


@pytest.fixture
def plan_of(spark, capsys):
    def explain(name):
        all_jobs()[name](spark, sample_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "bug_tfidf_weights",
        "match_form_streak",
        "news_category_pages",
        "score_roc_pr_curves",
        "toxic_corpus_split",
    ],
)
def test_ordered_jobs_avoid_single_partition_cross_joins_and_python_udfs(plan_of, name):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|EvalPython", plan_of(name)
    )


@pytest.mark.parametrize(
    "name", ["detection_filter", "score_decode", "toxic_utterance_split"]
)
def test_row_wise_jobs_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize("name", ["identity_term_counts", "rewrite_embedding_match"])
def test_lexicon_join_uses_broadcast_instead_of_shuffle(spark, plan_of, name):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(name)
    join_key = "phrase" if name == "identity_term_counts" else "term"
    assert "BroadcastHashJoin" in plan and f"hashpartitioning({join_key}" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("score_calibration")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(prob,0.0\).*In\(truth", plan
    )
    assert "logits" not in plan


def test_top_k_applies_partial_limit_before_shuffle(plan_of):
    plan = plan_of("news_outlet_headlines")
    assert "row_number(), 9, Partial" in plan
    assert "html" not in plan
