"""Tests for passing model coefficients between Spark tasks. All test data is synthetic."""

import json
import tracemalloc
from contextlib import closing
from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD, SparkContext
from pyspark.sql import functions as F

from siftworks.models import softmax, stripes
from siftworks.models.text import FeatureConfig, Logistic, TextClassifier
from siftworks.operators import shared_tables
from siftworks.session import get_shared_folder
from tests.support import deliver
from tests.test_shared_text_models import track_broadcasts
from tests.test_wide_text_models import fit_wide_model, make_wide_blocks


def list_chunk_files(spark):
    return set(Path(get_shared_folder(spark)).glob("*/*.arrow"))


@pytest.fixture
def examples(spark):
    rows = [(n, f"w{n % 5} v{n % 7} u{n % 11}", str(n % 5)) for n in range(100)]
    return spark.createDataFrame(rows, "id bigint, text string, label string")


def test_wide_fit_does_not_collect_or_broadcast_coefficients(spark, monkeypatch):
    broadcast_sizes = track_broadcasts(monkeypatch)
    with make_wide_blocks(spark, 20, 200_000) as blocks:
        tracemalloc.start()
        try:
            model = fit_wide_model(blocks, 20, 200_000, True)
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
    ids = np.arange(6000)
    np.testing.assert_array_equal(
        model.coefficients[:, ids * 7919 % 200_000].argmax(axis=0), ids % 20
    )
    assert not broadcast_sizes and peak_bytes < model.coefficients.nbytes / 2


def test_stripes_and_class_batches_are_reassembled_in_order(
    spark, examples, tmp_path, monkeypatch
):
    learner = Logistic(max_iterations=1, one_against_rest=True)
    baseline = TextClassifier.fit(examples, FeatureConfig(longest_run=1), learner)
    monkeypatch.setattr(stripes, "_SMALL_BYTES", 0)
    monkeypatch.setattr(stripes, "_STRIPE_BYTES", 100)
    monkeypatch.setattr(softmax, "_BATCH_BYTES", 300)
    monkeypatch.setattr(shared_tables, "_PIECE_BYTES", 150)
    with closing(
        TextClassifier.fit(examples, FeatureConfig(longest_run=1), learner)
    ) as chunked:
        assert chunked.weights.bounds == [0, 2, 3, 4, 5]
        chunked.save(str(tmp_path / "model"))
    with closing(TextClassifier.load(spark, str(tmp_path / "model"))) as loaded:
        np.testing.assert_allclose(
            loaded.coefficients, baseline.coefficients, atol=1e-5
        )
        np.testing.assert_allclose(loaded.intercepts, baseline.intercepts, atol=1e-5)


@pytest.mark.parametrize("is_mounted", [True, False])
def test_load_broadcasts_coefficients_only_without_shared_mount(
    spark, examples, tmp_path, monkeypatch, is_mounted
):
    model = TextClassifier.fit(
        examples, FeatureConfig(longest_run=1), Logistic(max_iterations=1)
    )
    model.save(str(tmp_path / "model"))
    expected = model.with_prediction(examples, F.col("text"), "found").collect()
    files_before = list_chunk_files(spark)
    monkeypatch.setattr(shared_tables, "_PIECE_BYTES", 200)
    if not is_mounted:
        monkeypatch.setattr(
            SparkContext, "getCheckpointDir", lambda _: "hdfs://cluster/shared"
        )
    broadcast_sizes = track_broadcasts(monkeypatch)
    with closing(TextClassifier.load(spark, str(tmp_path / "model"))) as loaded:
        assert set(broadcast_sizes) == {
            *loaded.terms.pieces,
            *([] if is_mounted else loaded.weights.pieces),
        }
        assert (list_chunk_files(spark) > files_before) == is_mounted
        assert (
            loaded.with_prediction(examples, F.col("text"), "found").collect()
            == expected
        )
    assert not broadcast_sizes and list_chunk_files(spark) == files_before


def test_state_from_earlier_passes_is_checkpointed_without_caching(spark, monkeypatch):
    checkpointed_rdds = []
    original_checkpoint = RDD.checkpoint
    monkeypatch.setattr(
        RDD,
        "checkpoint",
        lambda rdd: (checkpointed_rdds.append(rdd), original_checkpoint(rdd)),
    )
    monkeypatch.setattr(stripes, "_SMALL_BYTES", 0)
    partial_sums = np.ones((1, 4), np.float32), np.zeros(0)
    with make_wide_blocks(spark, 2, 4) as blocks, stripes.Stripes(
        blocks, 4, 4
    ) as column_stripes:
        for expected in ({}, {0: 0}, {0: 0, 1: 1}):
            assert column_stripes.run(
                len, lambda *_: partial_sums, lambda state, _: (len(state), state)
            ) == [expected]
            assert checkpointed_rdds and not any(
                rdd.is_cached for rdd in checkpointed_rdds
            )
