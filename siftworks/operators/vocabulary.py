"""Vocabularies, TF-IDF weights and word id sequences over an array column ``terms``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftworks.operators.frames import with_columns_once
from siftworks.session import materialize

PADDING_ID = 0
UNKNOWN_ID = 1


def top_terms(term_counts: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``n_occurrences``, with a 1-based rank in ``place``.

    Ties are broken by ascending ``term``. A histogram of the counts gives a frequency threshold
    to filter on first, so the final sort receives little more than ``limit`` rows across all tasks.
    """
    term_counts = materialize(term_counts)
    # There are at most sqrt(2 * total occurrences) distinct counts, so a single-partition window is safe.
    higher_counts_window = Window.orderBy(F.desc("n_occurrences")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    threshold = (
        term_counts.groupBy("n_occurrences")
        .count()
        .withColumn(
            "ahead", F.coalesce(F.sum("count").over(higher_counts_window), F.lit(0))
        )
        .filter(F.col("ahead") < limit)
        .agg(F.min("n_occurrences"))
    )
    sort_keys = [F.desc("n_occurrences"), F.asc("term")]
    most_frequent = (
        term_counts.filter(F.col("n_occurrences") >= threshold.scalar())
        .orderBy(*sort_keys)
        .limit(limit)
    )
    return most_frequent.withColumn(
        "place", F.row_number().over(Window.orderBy(*sort_keys))
    )


def tfidf_vocabulary(
    documents: DataFrame, n_documents: int, *, max_terms: int | None, min_df: int
) -> DataFrame:
    """Return the terms in at least ``min_df`` documents, with ``df`` and ``idf``; keep the top ``max_terms`` if set."""
    # Prepend each document's distinct terms so one explode yields both document frequency and occurrence counts.
    exploded = with_columns_once(
        documents.select("terms"), distinct=F.array_distinct("terms")
    ).select(
        F.size("distinct").alias("n_distinct"),
        F.posexplode(F.concat("distinct", "terms")),
    )
    in_distinct_prefix = F.col("pos") < F.col("n_distinct")
    term_counts = exploded.groupBy(F.col("col").alias("term")).agg(
        F.count_if(in_distinct_prefix).alias("df"),
        F.count_if(~in_distinct_prefix).alias("n_occurrences"),
    )
    idf = 1 + F.log((1 + n_documents) / (1 + F.col("df")))
    frequent_terms = term_counts.filter(F.col("df") >= min_df)
    return (
        frequent_terms if max_terms is None else top_terms(frequent_terms, max_terms)
    ).withColumn("idf", idf)


def tfidf_weights(
    documents: DataFrame, key_column: str, vocabulary: DataFrame
) -> DataFrame:
    """Compute ``tf``, ``df`` and the L2-normalized ``weight`` for each vocabulary term in each document.

    Other columns of ``documents`` are passed through. If the documents are partitioned by ``key_column``,
    their terms are never shuffled.
    """
    passthrough_columns = [column for column in documents.columns if column != "terms"]
    # Safe to broadcast: the vocabulary has at most ``max_terms`` rows.
    broadcast_vocabulary = F.broadcast(vocabulary.select("term", "df", "idf"))
    raw_weights = (
        documents.select(*passthrough_columns, F.explode("terms").alias("term"))
        .join(broadcast_vocabulary, "term")
        .groupBy(*passthrough_columns, "term", "df", "idf")
        .agg(F.count("*").alias("tf"))
        .withColumn("raw", (1 + F.log("tf")) * F.col("idf"))
    )
    l2_norm = F.sqrt(F.sum(F.col("raw") ** 2).over(Window.partitionBy(key_column)))
    return raw_weights.select(
        *passthrough_columns,
        "term",
        "tf",
        "df",
        (F.col("raw") / l2_norm).alias("weight"),
    )


def build_word_index(documents: DataFrame, vocab_size: int) -> DataFrame:
    """Assign ids in ``[2, vocab_size)`` to the most frequent words, reserving 0 for padding and 1 for unknown words."""
    grouped_terms = documents.select(F.explode("terms").alias("term")).groupBy("term")
    most_frequent = top_terms(
        grouped_terms.agg(F.count("*").alias("n_occurrences")),
        vocab_size - 1 - UNKNOWN_ID,
    )
    return most_frequent.select(
        F.col("term").alias("word"),
        (F.col("place") + UNKNOWN_ID).alias("word_id"),
        "n_occurrences",
    )


def with_word_ids(documents: DataFrame, word_index: DataFrame) -> DataFrame:
    """Replace ``terms`` with the array ``word_ids``. The other columns must uniquely identify a row."""
    key_columns = [column for column in documents.columns if column != "terms"]
    # Safe to broadcast: the word index has fewer than ``vocab_size`` rows.
    broadcast_index = F.broadcast(word_index.select("word", "word_id"))
    position_and_id = F.when(
        F.col("position").isNotNull(),
        F.struct("position", F.coalesce("word_id", F.lit(UNKNOWN_ID)).alias("word_id")),
    )
    return (
        documents.select(
            *key_columns, F.posexplode_outer("terms").alias("position", "word")
        )
        .join(broadcast_index, "word", "left")
        .groupBy(*key_columns)
        .agg(
            F.sort_array(F.collect_list(position_and_id))
            .getField("word_id")
            .alias("word_ids")
        )
    )


def pad_and_truncate_left(ids: Column, length: int) -> Column:
    """Return the last ``length`` ids, left-padded if needed."""
    return F.slice(
        F.concat(F.array_repeat(F.lit(PADDING_ID), length), ids), -length, length
    )


def pad_and_truncate_right(ids: Column, length: int) -> Column:
    """Return the first ``length`` ids, right-padded if needed."""
    return F.slice(F.concat(ids, F.array_repeat(F.lit(PADDING_ID), length)), 1, length)
