"""Tests for the linear text classifiers on small synthetic corpora."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from siftworks.errors import InputError
from siftworks.models import softmax, text
from siftworks.models.text import FeatureConfig, Logistic, NaiveBayes, TextClassifier
from tests.support import records

WORDS = [f"w{number}" for number in range(12)]


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    labels = rng.choices(range(3), [6, 3, 1], k=300)
    texts = [
        " ".join(rng.choices(WORDS + WORDS[4 * label : 4 * label + 4] * 3, k=8))
        for label in labels
    ]
    return spark.createDataFrame(
        list(zip(range(300), texts, map(str, labels))),
        "id bigint, text string, label string",
    )


def predicted(model, examples):
    return records(model.with_prediction(examples, F.col("text"), "found").sort("id"))


@pytest.mark.parametrize(
    "learner",
    [
        Logistic(c=3.0),
        Logistic(penalty=1e-5, balanced=True),
        Logistic(1, 1e-5, balanced=True, one_against_rest=True),
    ],
    ids=["plain", "balanced", "against the rest"],
)
def test_logistic_fit_matches_mllib_on_same_features(
    spark, examples, learner, monkeypatch
):
    monkeypatch.setattr(softmax, "_BATCH_BYTES", 2 * 4 * len(WORDS))
    model = TextClassifier.fit(examples, FeatureConfig(longest_run=1), learner)
    rows = predicted(model, examples)
    tf = np.array([[row["text"].split().count(word) for word in WORDS] for row in rows])
    tfidf = (
        (tf > 0)
        * (1 + np.log(np.maximum(tf, 1)))
        * (1 + np.log(301 / (1 + (tf > 0).sum(axis=0))))
    )
    vectors = tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
    labels = np.array([int(row["label"]) for row in rows])
    weights = 1 / np.bincount(labels)[labels] if learner.balanced else np.ones(300)

    def compute_mllib_probabilities(targets):
        train_data = pa.table(
            {"label": targets, "weight": weights, "features": list(vectors)}
        )
        train_data = (
            spark.createDataFrame(train_data)
            .coalesce(1)
            .withColumn("features", array_to_vector("features"))
        )
        penalty = learner.penalty or 1 / (3 * 300)
        mllib_model = LogisticRegression(
            regParam=penalty, standardization=False, weightCol="weight", tol=1e-12
        ).fit(train_data)
        odds = np.exp(
            vectors @ mllib_model.coefficientMatrix.toArray().T
            + mllib_model.interceptVector.toArray()
        )
        return odds / (odds.sum(axis=1, keepdims=True) + (mllib_model.numClasses == 2))

    if learner.one_against_rest:
        expected = np.column_stack(
            [
                compute_mllib_probabilities((labels == label).astype(int))
                for label in range(3)
            ]
        )
    else:
        expected = compute_mllib_probabilities(labels)
    assert model.converged
    assert [row["found"]["probability"] for row in rows] == pytest.approx(
        expected.max(1) / expected.sum(1), abs=1e-3
    )


def test_fit_reports_non_convergence_and_rejects_oversized_model(examples, monkeypatch):
    assert not TextClassifier.fit(
        examples, FeatureConfig(), Logistic(max_iterations=2)
    ).converged
    assert text.MAX_MODEL_BYTES > 400 * 200_000 * 5
    monkeypatch.setattr(text, "MAX_MODEL_BYTES", 600)
    with pytest.raises(InputError, match="room for 10 terms"):
        TextClassifier.fit(examples, FeatureConfig(), NaiveBayes())


@pytest.mark.parametrize(
    ("features", "learner"),
    [
        (FeatureConfig(100, longest_run=1), NaiveBayes()),
        (FeatureConfig(100, character_run=3), Logistic(balanced=True)),
        (FeatureConfig(), Logistic(c=3.0, one_against_rest=True)),
    ],
)
def test_model_generalizes_and_round_trips_through_save_and_load(
    spark, examples, tmp_path, features, learner
):
    model = TextClassifier.fit(examples.filter("id >= 100"), features, learner)
    assert model.coefficients.shape == (3, len(model.vocabulary))
    held_out = predicted(model, examples.filter("id < 100"))
    assert sum(row["found"]["label"] == row["label"] for row in held_out) >= 75
    model.save(str(tmp_path / "model"))
    assert (
        predicted(
            TextClassifier.load(spark, str(tmp_path / "model")),
            examples.filter("id < 100"),
        )
        == held_out
    )


def test_predictions_ignore_case_and_accents_with_accent_folding(examples):
    model = TextClassifier.fit(
        examples, FeatureConfig(100, fold_accents=True), NaiveBayes()
    )
    accented_df = examples.withColumn("text", F.translate("text", "w", "Ŵ"))
    assert [row["found"] for row in predicted(model, accented_df)] == [
        row["found"] for row in predicted(model, examples)
    ]
