"""Quality filters: length and repetition rules, and a likelihood ratio of hashed n-grams (Xie et al., 2023).

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted to trusted target
texts and one to the raw corpus. A document's score is the mean log ratio of the two probabilities over its
n-grams. It is near or above 0 for text that resembles the target, and well below 0 for text whose n-grams
are common only in the raw corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftworks.llm.buffers import (
    NON_SPACE,
    WORD_PUNCTUATION_CLASSES,
    Texts,
    Words,
    combine_hashes,
    find,
    map_texts,
    pieces,
    utf8,
    values_of,
)
from siftworks.operators.lookups import join_lookup

N_BUCKETS = 10_000
THRESHOLD = -0.25
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

_SYMBOLS = bytes(byte in b"#*$%&|<>" for byte in range(256))
_CHARACTER_STARTS = bytes(NON_SPACE[byte] and byte >> 6 != 0b10 for byte in range(256))
_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_repeat_words bigint, score double"


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in ``target`` to its probability in ``raw``.

    The raw counts are scaled to the size of the target before add-one smoothing is applied to both, so a
    small target shrinks the log ratios towards 0 and an empty one makes them 0.
    """
    target_counts = bucket_counts(target, n_buckets)
    raw_counts = bucket_counts(raw, n_buckets)
    if not raw_counts.any():
        return np.zeros(n_buckets)
    return np.log(
        (target_counts + 1)
        / (raw_counts * (target_counts.sum() / raw_counts.sum()) + 1)
    )


def bucket_counts(docs: DataFrame, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """Count the n-grams in each hash bucket across the distinct texts of ``docs`` (doc_id, text).

    Deduplication keeps the smallest doc_id. Without it, a heavily duplicated text's words would score as low quality.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for texts in pieces(
            text for batch in batches for text in values_of(batch["text"])
        ):
            counts += np.bincount(
                ngram_buckets(texts, n_buckets)[0], minlength=n_buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial = (
        _deduplicate_texts(docs)
        .select(utf8("text").alias("text"))
        .mapInArrow(count_ngrams, "bucket bigint, count bigint")
    )
    totals = partial.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute quality metrics on the full text of each row of ``docs`` (doc_id, text) and flag the rows to keep.

    Words are split on ASCII whitespace. In addition to doc_id, the result has:

    - n_words, word_chars (characters in words) and n_symbols (any of ``#*$%&|<>``);
    - n_dup_lines: non-blank lines that duplicate an earlier line;
    - n_repeat_words: words in a 5-gram that occurs more than once in the text;
    - base_failed: fewer than 10 words, or more than 20% of them repeated;
    - score, and kept: not base_failed, and the score is at or above ``threshold``.

    A null text is treated as empty: all metrics are 0 and it is rejected. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    lines = F.filter(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda line: line.rlike(r"[^\x20\x09-\x0D]"),
    )
    metrics_df = docs.select(
        "doc_id", lines.alias("lines"), _compute_metrics(log_ratios).alias("measures")
    )
    metrics = F.col("measures")
    return metrics_df.select(
        "doc_id",
        "measures.n_words",
        "measures.word_chars",
        "measures.n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        "measures.n_repeat_words",
        _fails_base_rules(metrics).alias("base_failed"),
        (~_fails_base_rules(metrics) & (metrics["score"] >= threshold)).alias("kept"),
        "measures.score",
    )


def drop_low_quality(
    docs: DataFrame, log_ratios: np.ndarray, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as kept, with all their columns and without a shuffle."""
    metrics = _compute_metrics(log_ratios)
    return docs.filter(~_fails_base_rules(metrics) & (metrics["score"] >= threshold))


def ngram_buckets(texts: Texts, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of each unigram and bigram. Runs of punctuation count as tokens."""
    words = texts.words(WORD_PUNCTUATION_CLASSES)
    is_bigram = words.owners[1:] == words.owners[:-1]
    hashes = np.concatenate(
        [words.hashes, combine_hashes(words.hashes[:-1], words.hashes[1:])[is_bigram]]
    )
    buckets = ((hashes >> 32) * n_buckets >> 32).view(np.int64)
    return buckets, np.concatenate([words.owners, words.owners[1:][is_bigram]])


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate by text hash. Only hashes are grouped, so texts are not shuffled if few hashes have duplicates."""
    hashed_docs = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    hash_counts = hashed_docs.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    joined = join_lookup(
        hashed_docs,
        hash_counts.filter(F.col("copies") > 1).drop("copies"),
        "digest",
        "left",
    )
    return joined.filter(
        F.col("first_id").isNull() | (F.col("doc_id") == F.col("first_id"))
    )


def _fails_base_rules(metrics: Column) -> Column:
    n_words = metrics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _compute_metrics(log_ratios: np.ndarray) -> Column:
    def compute_batch_metrics(texts: Texts) -> dict[str, np.ndarray]:
        words = texts.words(NON_SPACE)
        buckets, text_ids = ngram_buckets(texts, len(log_ratios))
        ngram_counts = np.bincount(text_ids, minlength=len(texts))
        return {
            "n_words": np.diff(words.bounds),
            "word_chars": _count_bytes(texts, _CHARACTER_STARTS),
            "n_symbols": _count_bytes(texts, _SYMBOLS),
            "n_repeat_words": np.bincount(
                words.owners[_is_repeated(words)], minlength=len(texts)
            ),
            "score": np.bincount(text_ids, log_ratios[buckets], len(texts))
            / np.maximum(ngram_counts, 1),
        }

    return map_texts(compute_batch_metrics, _METRICS_SCHEMA, "text")


def _count_bytes(texts: Texts, lookup_table: bytes) -> np.ndarray:
    counts = np.add.reduceat(
        np.append(texts.classes(lookup_table), np.uint8(0)),
        texts.bounds[:-1],
        dtype=np.int64,
    )
    return np.where(np.diff(texts.bounds) > 0, counts, 0)


def _is_repeated(words: Words) -> np.ndarray:
    """Flag words in a window that occurs more than once in the same text. Windows are compared by 64-bit hash."""
    n_windows = max(len(words.owners) - WINDOW_WORDS + 1, 0)
    window_hashes = words.owners[:n_windows].astype(np.uint64)
    for offset in range(WINDOW_WORDS):
        window_hashes = combine_hashes(
            window_hashes, words.hashes[offset : offset + n_windows]
        )
    starts = np.flatnonzero(
        words.owners[:n_windows] == words.owners[WINDOW_WORDS - 1 :]
    )
    window_hashes = window_hashes[starts]
    distinct, counts = np.unique(window_hashes, return_counts=True)
    starts = starts[find(distinct[counts > 1], window_hashes) >= 0]
    is_repeated = np.zeros(len(words.owners), bool)
    for offset in range(WINDOW_WORDS):
        is_repeated[starts + offset] = True
    return is_repeated
