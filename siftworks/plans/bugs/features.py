"""Feature engineering for bug classifiers: TF-IDF weights, word id sequences, class weights and few-shot samples."""

from __future__ import annotations

import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.functions.hashing import DEFAULT_SEED
from siftworks.models.text import FeatureConfig
from siftworks.operators import vocabulary
from siftworks.operators.frames import materialize_counted
from siftworks.operators.ordered import with_running_sums
from siftworks.operators.sampling import sample_per_group
from siftworks.plans.bugs.corpus import (
    is_train,
    model_text,
    load_or_build_corpus,
    split_counts,
)
from siftworks.session import run_concurrently, repartition_by_keys, materialize
from siftworks.sources.output import Output

TFIDF_FEATURES = FeatureConfig(max_terms=200_000, min_df=2, fold_accents=True)
WORD_INDEX_SIZE = 30_000
SEQUENCE_LENGTH = 200
SHOTS_PER_CLASS = 8
# Sequence models tokenize on spaces, tabs, line feeds and ASCII punctuation other than the apostrophe.
_SEPARATORS = " \t\n" + string.punctuation.replace("'", "")
_SEQUENCE_WORD_PATTERN = f"[^{re.escape(_SEPARATORS)}]+"


def build_label_table(corpus: DataFrame) -> DataFrame:
    """Return the dense ``label_id``, ``n_rows`` and balanced class ``weight`` of each training component."""
    class_counts = (
        corpus.filter(is_train()).groupBy("component").agg(F.count("*").alias("n_rows"))
    )
    sum_columns = {"classes": F.lit(1), "rows": F.col("n_rows")}
    return with_running_sums(
        class_counts, [], ["component"], sum_columns, totals=True
    ).select(
        "component",
        (F.col("classes") - 1).cast("int").alias("label_id"),
        "n_rows",
        (F.col("rows_total") / F.col("classes_total") / F.col("n_rows")).alias(
            "weight"
        ),
    )


def sample_few_shot_examples(
    corpus: DataFrame, shots: int = SHOTS_PER_CLASS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``shots`` training rows per component, numbered in ``slot``."""
    return sample_per_group(
        corpus.filter(is_train()), ["component"], ["line_id"], shots, seed, "slot"
    )


def with_sequence_words(corpus: DataFrame) -> DataFrame:
    """Tokenize ``text`` into lowercase ``terms`` for sequence models."""
    return corpus.withColumn(
        "terms", F.regexp_extract_all(F.lower("text"), F.lit(_SEQUENCE_WORD_PATTERN), 0)
    )


def encode_sequences(
    documents: DataFrame, word_index: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Replace ``terms`` with ``training_ids`` (last ``length`` words) and ``serving_ids`` (first ``length`` words)."""
    terms = F.col("terms")
    # Keep only the first and last ``length`` words, since neither sequence uses the rest.
    head_and_tail = F.concat(F.slice(terms, 1, length), F.slice(terms, -length, length))
    encoded = vocabulary.with_word_ids(
        documents.withColumn(
            "terms", F.when(F.size(terms) > 2 * length, head_and_tail).otherwise(terms)
        ),
        word_index,
    )
    return encoded.withColumns(
        {
            "training_ids": vocabulary.pad_and_truncate_left(F.col("word_ids"), length),
            "serving_ids": vocabulary.pad_and_truncate_right(F.col("word_ids"), length),
        }
    ).drop("word_ids")


def unknown_label_counts(corpus: DataFrame, labels: DataFrame) -> dict[str, int]:
    """Count total, used and skipped test rows. A row is skipped if its component is not in the training set."""
    test_counts = (
        corpus.filter(~is_train())
        .groupBy("component")
        .count()
        .join(labels, "component", "left")
    )
    total, used = test_counts.agg(
        F.sum("count"), F.sum(F.when(F.col("label_id").isNotNull(), F.col("count")))
    ).first()
    return {
        "total": total or 0,
        "used": used or 0,
        "skipped": (total or 0) - (used or 0),
    }


@job
def bug_tfidf_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    corpus_dir: str | None = None,
) -> DataFrame:
    """Compute unigram and bigram TF-IDF weights for every report, using training set statistics only."""
    texts = load_or_build_corpus(spark, data_dir, corpus_dir).select(
        "line_id", "split", model_text().alias("text")
    )
    corpus, row_counts = materialize_counted(texts, **split_counts())

    def extract_terms(reports: DataFrame) -> DataFrame:
        return TFIDF_FEATURES.with_terms(reports, F.col("text")).drop("text")

    vocab = vocabulary.tfidf_vocabulary(
        extract_terms(corpus.filter(is_train())),
        row_counts["train"],
        max_terms=TFIDF_FEATURES.max_terms,
        min_df=TFIDF_FEATURES.min_df,
    )
    saved_vocab = Output.new_run(spark, output_dir, "bug-tfidf").parquet(
        vocab, "vocabulary"
    )
    weights = vocabulary.tfidf_weights(
        extract_terms(repartition_by_keys(corpus, "line_id")), "line_id", saved_vocab
    )
    return weights.select("line_id", "term", "split", "tf", "df", "weight")


@job
def bug_word_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    corpus_dir: str | None = None,
) -> DataFrame:
    """Build and save the frequency-ranked word index of the training texts."""
    train = with_sequence_words(
        load_or_build_corpus(spark, data_dir, corpus_dir).filter(is_train())
    )
    output = Output.new_run(spark, output_dir, "bug-words")
    return output.parquet(
        vocabulary.build_word_index(train, WORD_INDEX_SIZE), "vocabulary"
    )


def build_sequence_dataset(corpus: DataFrame, output: Output) -> DataFrame:
    """Encode the reports whose component is in the training set, and save the word index and label table."""
    corpus = materialize(corpus.select("line_id", "split", "component", "text"))
    train = with_sequence_words(corpus.filter(is_train()))
    word_index, labels = run_concurrently(
        output.spark,
        [
            lambda: output.parquet(
                vocabulary.build_word_index(train, WORD_INDEX_SIZE), "vocabulary"
            ),
            lambda: output.parquet(
                build_label_table(corpus).select("component", "label_id"), "labels"
            ),
        ],
    )
    output.report("test_rows", unknown_label_counts(corpus, labels))
    labelled = with_sequence_words(
        repartition_by_keys(corpus.join(labels, "component"), "line_id")
    )
    return encode_sequences(
        labelled.select("line_id", "split", "label_id", "terms"), word_index
    )


@job
def bug_sequence_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    corpus_dir: str | None = None,
) -> DataFrame:
    """Encode reports as fixed-length word id sequences with label ids, for training and for serving."""
    output = Output.new_run(spark, output_dir, "bug-sequences")
    return build_sequence_dataset(
        load_or_build_corpus(spark, data_dir, corpus_dir), output
    )


@job
def bug_class_weights(
    spark: SparkSession, data_dir: str, *, corpus_dir: str | None = None
) -> DataFrame:
    """Assign a dense label id and a balanced class weight to each component in the training set."""
    return build_label_table(load_or_build_corpus(spark, data_dir, corpus_dir))


@job
def bug_few_shot_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    corpus_dir: str | None = None,
    shots: int = SHOTS_PER_CLASS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Deterministically sample up to ``shots`` training reports per component, regardless of row order."""
    corpus = load_or_build_corpus(spark, data_dir, corpus_dir)
    sample = sample_few_shot_examples(
        corpus.select(
            "line_id", "split", "component", model_text().alias("model_text")
        ),
        shots,
        seed,
    )
    return sample.join(build_label_table(corpus), "component").select(
        "component",
        "slot",
        "label_id",
        F.col("n_rows").alias("n_available"),
        "line_id",
        "model_text",
    )
