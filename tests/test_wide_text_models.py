"""Tests for text models whose coefficients stay on the executors during training. All test data is synthetic."""

import pickle
import random
import tracemalloc
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import RDD

from siftworks.models import softmax, stripes, text, training
from siftworks.models.softmax import LabelledRows, SparseRows
from siftworks.models.text import FeatureConfig, Logistic, NaiveBayes, TextClassifier
from siftworks.models.training import Blocks
from siftworks.sources.output import Output


def make_wide_blocks(spark, n_classes, n_features):
    def to_labelled_rows(batch):
        ids = batch["id"].to_numpy()
        rows = SparseRows(
            np.ones(len(ids), int),
            (ids * 7919 % n_features).astype(np.int32),
            np.ones(len(ids), "f4"),
        )
        return LabelledRows(rows, ids % n_classes)

    return Blocks(
        spark.range(8000, numPartitions=4).filter("id < 6000"), to_labelled_rows
    )


def fit_wide_model(blocks, n_classes, n_features, one_against_rest):
    class_counts = np.full(n_classes, 6000 // n_classes)
    class_weights = np.ones(n_classes)
    return softmax.fit_logistic(
        blocks, n_features, class_counts, class_weights, 1e-5, 3, one_against_rest
    )


@pytest.mark.parametrize("one_against_rest", [True, False])
def test_fit_bounds_driver_memory_and_cleans_up_checkpoints(
    spark, monkeypatch, one_against_rest
):
    checkpointed_rdds = []
    original_checkpoint = RDD.checkpoint
    monkeypatch.setattr(
        RDD,
        "checkpoint",
        lambda rdd: (checkpointed_rdds.append(rdd), original_checkpoint(rdd)),
    )
    with make_wide_blocks(spark, 20, 200_000) as blocks:
        tracemalloc.start()
        try:
            model = fit_wide_model(blocks, 20, 200_000, one_against_rest)
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
    assert (
        model.coefficients[:, 7919].argmax() == 1
        and peak_bytes < 3 * model.coefficients.nbytes
    )
    assert not any(
        Path(urlparse(rdd.getCheckpointFile()).path).exists()
        for rdd in checkpointed_rdds
    )


def test_task_receives_full_model_as_multiple_rdd_elements(spark, monkeypatch):
    sc = spark.sparkContext
    captured_rdds = []
    original_one_by_one = training.one_by_one
    monkeypatch.setattr(
        training,
        "one_by_one",
        lambda rdd: captured_rdds.append(rdd) or original_one_by_one(rdd),
    )
    messages = sc.parallelize(
        [(task, bytes([n]) * 10_000) for task in range(3) for n in range(5)], 2
    )
    with Blocks(
        spark.range(210_000, numPartitions=3).filter("id < 100000"), len
    ) as blocks:
        actual = blocks.deliver(
            messages, lambda chunks, sizes: [(sorted(c[0] for c in chunks), sum(sizes))]
        ).collect()
    assert actual == [([0, 1, 2, 3, 4], 70_000), ([0, 1, 2, 3, 4], 30_000)]
    assert (
        captured_rdds[-1].map(lambda element: len(pickle.dumps(element))).max() < 21_000
    )


def test_training_passes_do_not_collect_gradients(spark, monkeypatch):
    collected, original_collect = [], RDD.collect

    def collect_spy(rdd):
        collected.append(original_collect(rdd))
        return collected[-1]

    monkeypatch.setattr(RDD, "collect", collect_spy)
    with make_wide_blocks(spark, 2, 200_000) as blocks:
        model = fit_wide_model(blocks, 2, 200_000, False)
    assert (
        model.passes > 3
        and len(pickle.dumps(collected)) < model.coefficients.nbytes / 100
    )


@pytest.mark.parametrize("one_against_rest", [True, False])
def test_striped_fit_matches_unpartitioned_fit(spark, monkeypatch, one_against_rest):
    rng = random.Random(0)
    rows = [
        (n, " ".join(f"w{rng.randrange(9 + n % 3 * 3)}" for _ in range(6)), str(n % 3))
        for n in range(200)
    ]
    train_df = spark.createDataFrame(rows, "id bigint, text string, label string")
    learner = Logistic(c=30.0, max_iterations=8, one_against_rest=one_against_rest)
    baseline = TextClassifier.fit(train_df, FeatureConfig(longest_run=1), learner)
    monkeypatch.setattr(stripes, "_SMALL_BYTES", 0)
    monkeypatch.setattr(stripes, "_STRIPE_BYTES", 80)
    monkeypatch.setattr(text, "_DOCUMENTS_PER_TASK", 100)
    striped = TextClassifier.fit(train_df, FeatureConfig(longest_run=1), learner)
    np.testing.assert_allclose(striped.coefficients, baseline.coefficients, atol=1e-3)
    np.testing.assert_allclose(striped.intercepts, baseline.intercepts, atol=1e-3)


@pytest.mark.parametrize("min_df", [1, 3], ids=["with terms", "without terms"])
def test_save_does_not_embed_coefficients_in_query_plan(
    spark, monkeypatch, tmp_path, capsys, min_df
):
    train_df = spark.createDataFrame(
        [(1, "aa bb", "x"), (2, "bb cc", "y")], "id bigint, text string, label string"
    )
    model = TextClassifier.fit(train_df, FeatureConfig(min_df=min_df), NaiveBayes())
    original_parquet = Output.parquet
    monkeypatch.setattr(
        Output,
        "parquet",
        lambda output, df, name: df.explain() or original_parquet(output, df, name),
    )
    model.save(str(tmp_path / "model"))
    assert "LocalTableScan" not in capsys.readouterr().out
    loaded = TextClassifier.load(spark, str(tmp_path / "model"))
    assert loaded.vocabulary.to_pylist() == model.vocabulary.to_pylist()
    np.testing.assert_array_equal(loaded.coefficients, model.coefficients)
