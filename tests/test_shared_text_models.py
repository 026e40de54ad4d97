"""Tests that the Spark driver distributes text models only in chunks. All test data is synthetic."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark import Broadcast, SparkContext
from pyspark.sql import functions as F

from siftworks.models.text import FeatureConfig, NaiveBayes, TextClassifier
from tests.support import deliver

N_TEXTS, N_WORDS, N_CLASSES = 2000, 100, 20
MAX_CHUNK_BYTES = 5 << 20


def track_broadcasts(monkeypatch):
    """Return a dict that tracks the pickled size of each new broadcast until it is destroyed."""
    sizes = {}
    original_broadcast = SparkContext.broadcast
    original_destroy = Broadcast.destroy

    def broadcast_spy(sc, value):
        broadcast = original_broadcast(sc, value)
        sizes[broadcast] = len(pickle.dumps(value))
        return broadcast

    monkeypatch.setattr(SparkContext, "broadcast", broadcast_spy)
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast: (sizes.pop(broadcast), original_destroy(broadcast)),
    )
    return sizes


@pytest.fixture(scope="module")
def examples(spark):
    words = F.transform(
        F.sequence(F.lit(1), F.lit(N_WORDS)), lambda n: F.md5(F.concat_ws(" ", "id", n))
    )
    label = (F.col("id") % N_CLASSES).cast("string")
    return spark.range(N_TEXTS, numPartitions=2).withColumns(
        {"text": F.array_join(words, " "), "label": label}
    )


@pytest.fixture(scope="module")
def wide(examples):
    """Return a model (10 MB of terms, 16 MB of coefficients) and the sizes of the broadcasts left after fitting."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        broadcast_sizes = track_broadcasts(monkeypatch)
        return TextClassifier.fit(
            examples, FeatureConfig(longest_run=1), NaiveBayes()
        ), list(broadcast_sizes.values())


def test_large_vocabulary_is_broadcast_in_ordered_chunks(examples, wide):
    model, broadcast_sizes = wide
    assert max(broadcast_sizes) < MAX_CHUNK_BYTES
    words = sorted(word for row in examples.collect() for word in row.text.split())
    assert model.vocabulary["term"].to_pylist() == words
    scored_df = model.with_prediction(examples, F.col("text"), "found")
    assert scored_df.filter("found.label = label").count() == N_TEXTS


def test_load_retains_no_model_copy_on_driver(spark, wide, tmp_path, monkeypatch):
    model, _ = wide
    model.save(str(tmp_path / "model"))
    broadcast_sizes = track_broadcasts(monkeypatch)
    bytes_before = pa.total_allocated_bytes()
    loaded = TextClassifier.load(spark, str(tmp_path / "model"))
    assert (
        pa.total_allocated_bytes() - bytes_before < 1 << 20
        and max(broadcast_sizes.values()) < MAX_CHUNK_BYTES
    )
    assert loaded.vocabulary.to_pydict() == model.vocabulary.to_pydict()
    np.testing.assert_array_equal(loaded.coefficients, model.coefficients)


def test_term_contributions_are_computed_on_executors(wide, monkeypatch):
    model = wide[0]
    broadcast_sizes = track_broadcasts(monkeypatch)
    contributions = model.term_pulls("0").toArrow().sort_by("term")
    assert not broadcast_sizes
    centered_coefficients = model.coefficients[0] - model.coefficients.mean(axis=0)
    np.testing.assert_array_equal(
        contributions["pull"],
        model.vocabulary["idf"].to_numpy() * centered_coefficients,
    )
    assert model.term_pulls("unseen").filter("pull = 0").count() == N_TEXTS * N_WORDS
