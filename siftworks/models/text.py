"""Linear text classifiers on TF-IDF features."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.errors import InputError
from siftworks.functions import text
from siftworks.functions.arrays import softmax
from siftworks.models.saving import open_latest_version, save_version
from siftworks.models.softmax import (
    FitResult,
    LabelledRows,
    SparseRows,
    fit_logistic,
    fit_naive_bayes,
)
from siftworks.models.training import Blocks, partition_deterministically, task_count
from siftworks.models.weights import split_by_class
from siftworks.operators.frames import fetch, materialize_counted
from siftworks.operators.shared_tables import SharedTable
from siftworks.operators.vocabulary import tfidf_vocabulary
from siftworks.session import materialize
from siftworks.sources import storage
from siftworks.sources.output import Output

log = logging.getLogger("siftworks")

# Every task reads the model, so exceeding this limit fails the job. Terms are never merged or dropped to fit.
MAX_MODEL_BYTES = 2 << 30
MAX_CLASSES = 100_000
_TERM_BYTES = 48
_DOCUMENTS_PER_TASK = 2000
_PREDICTION = pa.struct({"label": pa.string(), "probability": pa.float64()})
_PLAIN_FIELDS = ("labels", "class_rows", "one_against_rest", "passes", "converged")


@dataclass(frozen=True)
class FeatureConfig:
    """Tokenization and vocabulary settings.

    Terms are lowercase word n-grams of length 1 to ``longest_run``, or character n-grams of length
    ``character_run`` if set. The vocabulary includes every term found in at least ``min_df``
    documents, optionally limited to the ``max_terms`` most frequent.
    """

    max_terms: int | None = None
    min_df: int = 1
    longest_run: int = 2
    shortest_word: int = 2
    fold_accents: bool = False
    character_run: int | None = None

    def with_terms(
        self, df: DataFrame, text_col: Column, output_col: str = "terms"
    ) -> DataFrame:
        """Tokenize ``text_col`` into an array column of terms, keeping duplicates."""
        df = df.withColumn(output_col, F.lower(text.or_empty(text_col)))
        normalized = (
            text.fold_accents(F.col(output_col))
            if self.fold_accents
            else F.col(output_col)
        )
        if self.character_run:
            ngrams = F.lit(f"(?s)(?=(.{{{self.character_run}}})).")
            return df.withColumn(
                output_col,
                F.regexp_extract_all(text.normalize_whitespace(normalized), ngrams, 1),
            )
        ngrams = [
            text.ngrams(F.col(output_col), n) for n in range(1, self.longest_run + 1)
        ]
        return df.withColumn(
            output_col, text.words(normalized, self.shortest_word)
        ).withColumn(output_col, F.concat(*ngrams))


@dataclass(frozen=True)
class Logistic:
    """L2-regularized logistic regression: multinomial, or one-vs-rest if ``one_against_rest`` is set.

    Set the regularization strength either as ``penalty`` on the mean loss or as ``c``, the weight of
    the summed loss. ``balanced`` weights rows by inverse class frequency.
    """

    c: float = 1.0
    penalty: float | None = None
    balanced: bool = False
    max_iterations: int = 300
    one_against_rest: bool = False

    def fit(
        self, blocks: Blocks, n_features: int, class_counts: np.ndarray
    ) -> FitResult:
        """Fit a coefficient vector and an intercept for each class."""
        class_weights = (
            1 / class_counts if self.balanced else np.ones(len(class_counts))
        )
        penalty = self.penalty or 1 / (self.c * int(class_counts.sum()))
        return fit_logistic(
            blocks,
            n_features,
            class_counts,
            class_weights,
            penalty,
            self.max_iterations,
            self.one_against_rest,
        )


@dataclass(frozen=True)
class NaiveBayes:
    """Complement naive Bayes with additive smoothing."""

    smoothing: float = 1.0

    def fit(
        self, blocks: Blocks, n_features: int, class_counts: np.ndarray
    ) -> FitResult:
        """Fit a coefficient vector and an intercept for each class."""
        return fit_naive_bayes(blocks, n_features, class_counts, self.smoothing)


@dataclass(frozen=True, eq=False)
class TextClassifier:
    """A fitted classifier. Scoring is row-wise, needs no shuffle, and supports batch and streaming.

    ``terms`` has one row per term, sorted, and ``weights`` has one row per class. Fitting, saving and
    scoring share these tables, and the Spark driver's Python process keeps no copy of them.
    """

    spark: SparkSession
    features: FeatureConfig
    labels: list[str]
    class_rows: list[int]
    terms: SharedTable
    weights: SharedTable
    intercepts: np.ndarray
    one_against_rest: bool
    passes: int
    converged: bool

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: FeatureConfig,
        estimator: Logistic | NaiveBayes,
    ) -> TextClassifier:
        """Train on the ``id``, ``text`` and ``label`` columns. The input is scanned twice."""
        spark = train_df.sparkSession
        counts = fetch(train_df.groupBy("label").count(), "classes", MAX_CLASSES)
        if not counts:
            raise InputError("There are no training rows.")
        labels, class_counts = map(
            list, zip(*sorted((row["label"], row["count"]) for row in counts))
        )
        n_rows = sum(class_counts)

        partitioned_df = partition_deterministically(
            train_df, task_count(spark, n_rows, _DOCUMENTS_PER_TASK, tasks_per_core=1)
        )
        documents_df = materialize(
            features.with_terms(partitioned_df, F.col("text")).select("label", "terms")
        )
        vocabulary_df = tfidf_vocabulary(
            documents_df, n_rows, max_terms=features.max_terms, min_df=features.min_df
        )
        term_limit = MAX_MODEL_BYTES // (4 * len(labels) + _TERM_BYTES)
        vocabulary_df, metrics = materialize_counted(
            vocabulary_df.select("term", "df", "idf")
        )
        if metrics["rows"] > term_limit:
            raise InputError(
                f"{len(labels)} classes leave room for {term_limit} terms; raise min_df or set max_terms."
            )
        terms = SharedTable.of_frame(
            vocabulary_df, "term", metrics["rows"] * _TERM_BYTES
        )

        def vectorize_batch(batch: pa.RecordBatch) -> LabelledRows:
            rows = _tfidf_rows(batch["terms"], terms.whole(), np.float32)
            return LabelledRows(
                rows, pc.index_in(batch["label"], pa.array(labels)).to_numpy()
            )

        with Blocks(documents_df, vectorize_batch) as blocks:
            result = estimator.fit(blocks, max(len(terms), 1), np.array(class_counts))
        if not result.converged:
            log.warning(
                "The fit stopped after %d passes without converging.", result.passes
            )
        params = result.weights, result.intercepts.astype(float)
        one_vs_rest = isinstance(estimator, Logistic) and estimator.one_against_rest
        return cls(
            spark,
            features,
            labels,
            class_counts,
            terms,
            *params,
            one_vs_rest,
            result.passes,
            result.converged,
        )

    @property
    def vocabulary(self) -> pa.Table:
        """Every ``term`` with its ``df`` and ``idf``, loaded into this process for inspection."""
        return self.terms.whole()

    @property
    def coefficients(self) -> np.ndarray:
        """The class-by-term coefficient matrix, loaded into this process for inspection."""
        return np.array(split_by_class(self.weights))

    def close(self) -> None:
        """Release the model's memory immediately. This invalidates the model and any DataFrame it scores."""
        self.terms.close()
        self.weights.close()

    def save(self, folder: str) -> None:
        """Save the labels, vocabulary and coefficients as the latest version in ``folder``."""
        metadata = {
            "features": asdict(self.features),
            "intercepts": self.intercepts.tolist(),
            **{name: getattr(self, name) for name in _PLAIN_FIELDS},
        }

        def write_tables(output: Output) -> None:
            output.parquet(self.terms.to_frame(self.spark), "vocabulary")
            output.parquet(self.weights.to_frame(self.spark), "coefficients")

        save_version(self.spark, folder, metadata, write_tables)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TextClassifier:
        """Load the latest classifier saved in ``folder``, raising an error if there is none."""
        folder, metadata = open_latest_version(spark, folder)
        terms = spark.read.schema("term string, df bigint, idf double").parquet(
            storage.join(folder, "vocabulary")
        )
        weights = spark.read.schema("label_id bigint, weights array<float>").parquet(
            storage.join(folder, "coefficients")
        )
        n_terms = terms.count()
        return cls(
            spark,
            FeatureConfig(**metadata["features"]),
            terms=SharedTable.of_frame(terms, "term", n_terms * _TERM_BYTES),
            weights=SharedTable.store_frame(
                weights, "label_id", 4 * n_terms * len(metadata["labels"])
            ),
            intercepts=np.array(metadata["intercepts"]),
            **{name: metadata[name] for name in _PLAIN_FIELDS},
        )

    def with_prediction(
        self, df: DataFrame, text_col: Column, output_col: str
    ) -> DataFrame:
        """Add the struct column ``output_col`` with the most probable ``label`` and its ``probability``."""
        return with_routed_prediction({"": self}, df, F.lit(""), text_col, output_col)

    def with_probability(
        self, df: DataFrame, text_col: Column, label: str, output_col: str
    ) -> DataFrame:
        """Add the probability of ``label``, or 0 if the label was not in the training data."""
        if label not in self.labels:
            return df.withColumn(output_col, F.lit(0.0))
        scored_df = with_routed_prediction(
            {"": self}, df, F.lit(""), text_col, output_col, label
        )
        return scored_df.withColumn(output_col, F.col(output_col).probability)

    def term_pulls(self, label: str) -> DataFrame:
        """Return each ``term`` and its per-occurrence contribution (``pull``) to ``label``, relative to the class mean."""
        weights = self.weights
        label_id = self.labels.index(label) if label in self.labels else None

        def compute_contributions(terms: pa.Table, term_slice: slice) -> pa.Table:
            coefficients = np.array(
                [row[term_slice] for row in split_by_class(weights)]
            )
            centered_weights = (
                0.0
                if label_id is None
                else coefficients[label_id] - coefficients.mean(axis=0)
            )
            return pa.table(
                {
                    "term": terms["term"],
                    "pull": terms["idf"].to_numpy() * centered_weights,
                }
            )

        return self.terms.map_pieces(
            self.spark, compute_contributions, "term string, pull double"
        )

    @property
    def _shared(self) -> tuple:
        return (
            self.terms,
            self.weights,
            self.intercepts,
            pa.array(self.labels),
            self.one_against_rest,
        )


def with_routed_prediction(
    models: Mapping[str, TextClassifier],
    df: DataFrame,
    route_col: Column,
    text_col: Column,
    output_col: str,
    label: str | None = None,
) -> DataFrame:
    """Score each row with the model selected by ``route_col``, in a single pass for all models.

    The struct ``output_col`` holds the most probable ``label``, or the given one, and its ``probability``.
    Both are null for a route without a model. All models must use the same feature config.
    """
    model_states = {key: model._shared for key, model in models.items()}

    def score_with_model(model_state: tuple, terms: pa.Array) -> pa.StructArray:
        vocabulary, weights, intercepts, labels, one_vs_rest = model_state
        scores = (
            _tfidf_rows(terms, vocabulary.whole(), np.float64).scores(
                split_by_class(weights)
            )
            + intercepts
        )
        label_id = None if label is None else labels.index(label).as_py()
        # Normalizing one-vs-rest sigmoids to sum to 1 is equivalent to a softmax over the log-sigmoids.
        return select_class(
            -np.logaddexp(0, -scores) if one_vs_rest else scores, labels, label_id
        )

    @F.arrow_udf("label string, probability double")
    def score(routes: pa.Array, terms: pa.Array) -> pa.Array:
        chunks = [pa.nulls(1, _PREDICTION)]
        result_indices = np.zeros(len(terms), np.int64)
        for key in model_states.keys() & routes.unique().to_pylist():
            row_indices = pc.indices_nonzero(pc.equal(routes, key)).to_numpy()
            result_indices[row_indices] = sum(map(len, chunks)) + np.arange(
                len(row_indices)
            )
            chunks.append(score_with_model(model_states[key], terms.take(row_indices)))
        return pa.concat_arrays(chunks).take(result_indices)

    [features] = {model.features for model in models.values()} or [FeatureConfig()]
    return features.with_terms(df, text_col, output_col).withColumn(
        output_col, score(route_col, output_col)
    )


def select_class(
    scores: np.ndarray, labels: pa.Array, label_id: int | None = None
) -> pa.StructArray:
    """Return the label and softmax probability for ``label_id``, defaulting to each row's top-scoring class."""
    label_ids = (
        scores.argmax(axis=1) if label_id is None else np.full(len(scores), label_id)
    )
    probability = softmax(scores)[np.arange(len(scores)), label_ids]
    return pa.StructArray.from_arrays(
        [labels.take(label_ids), pa.array(probability)], ["label", "probability"]
    )


def _tfidf_rows(
    terms: pa.ListArray, vocabulary: pa.Table, precision: type
) -> SparseRows:
    """Compute TF-IDF for a batch of documents, matching :func:`siftworks.operators.vocabulary.tfidf_weights`."""
    term_ids = pc.index_in(terms.flatten(), vocabulary["term"]).fill_null(-1).to_numpy()
    doc_ids = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
    in_vocab = term_ids >= 0
    flat_indices, tf = np.unique(
        doc_ids[in_vocab] * len(vocabulary) + term_ids[in_vocab], return_counts=True
    )
    rows, cols = np.divmod(flat_indices, max(len(vocabulary), 1))
    weights = (1 + np.log(tf)) * vocabulary["idf"].to_numpy()[cols]
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
    return SparseRows(
        np.bincount(rows, minlength=len(terms)),
        cols.astype(np.int32),
        weights.astype(precision),
    )
