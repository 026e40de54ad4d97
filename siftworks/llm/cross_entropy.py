"""Cross-entropy difference scoring (Moore and Lewis, 2010) of a document's similarity to a target corpus.

The target and background n-gram models share the same order, smoothing and vocabulary, and the
background counts are scaled to the target size, so differences in loss reflect content rather than
corpus size. Each order is smoothed towards the next lower order with a Dirichlet prior:

    P(word | context) = (count(context, word) + prior * P(word | shorter context)) / (count(context) + prior)
    P(word)           = (count(word) + 1) / (tokens + vocabulary size)

All n-grams of all documents are counted. The counts stay sharded and are never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftworks.errors import InputError
from siftworks.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    decompress,
    pack,
    shard_runs,
    unpack,
)
from siftworks.llm.buffers import (
    WORD_PUNCTUATION_CLASSES,
    sizes_to_offsets,
    combine_hashes,
    pieces,
    utf8,
    values_of,
)

_END = np.uint64(0x2545F4914F6CDD1D)
_START = np.uint64(0xD6E8FEB86659FD93)

# The high bits of an n-gram's hash determine its shard, so only the low six bytes are shuffled. In a shard of
# two million n-grams, about one in a hundred million then collides with another and shares its counts.
_KEY_BYTES = 6

_REQUESTS = (
    "block int, shard int, length int, keys binary, target binary, background binary"
)
_REPLIES = "block int, shard int, length int, target binary, background binary"
_SCORES = (
    "doc_id bigint, n_tokens bigint, target_entropy double, background_entropy double"
)


@dataclass(frozen=True)
class _ModelParams:
    """Hyperparameters and corpus totals for the target and background models."""

    order: int
    prior: float
    vocabulary_size: int
    target_tokens: int
    background_tokens: int


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    *,
    order: int = 2,
    prior: float = 50.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text) as its target cross-entropy minus its background cross-entropy.

    The target model is trained on rows where ``in_target`` is true, and the background model on all rows.
    Returns doc_id, n_tokens, target_entropy and background_entropy in bits per token, and their difference
    as score. Lower scores are more similar to the target. Scoring is leave-one-out: each token's own
    occurrence is excluded from the counts, so neither model benefits from having seen it. Duplicates still
    count, so a text that is repeated outside the target scores poorly.

    Tokens are alphanumeric runs, runs of other visible characters, and an end-of-text token. A null or
    empty text has only the end-of-text token. A null ``in_target`` is treated as false, and all scores are
    0 if there are no target rows. Duplicate rows and rows with null ids are all counted and returned.
    Other columns are ignored, and empty input returns no rows.
    """
    if order < 1 or prior <= 0:
        raise InputError("The order must be at least 1 and the prior positive.")
    df = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.coalesce(in_target, F.lit(False)).alias("in_target"),
    )
    totals = (
        shared_vocabulary(df)
        .agg(F.count("*"), F.sum("target"), F.sum("background"))
        .first()
    )
    params = _ModelParams(order, prior, *(total or 0 for total in totals))
    blocks = Blocks.of(df, block_bytes)
    n_shards = blocks.count

    def count_ngrams(block: pa.Table) -> pa.Table:
        return _count_in_block(block, order, n_shards)

    def score_documents(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        return _score_block(block, global_counts, params)

    requests = blocks.documents().applyInArrow(count_ngrams, _REQUESTS)
    global_counts = blocks.deal(requests, "shard").applyInArrow(
        _sum_over_blocks, _REPLIES
    )
    scores = (
        blocks.documents()
        .cogroup(blocks.deal(global_counts, "block"))
        .applyInArrow(score_documents, _SCORES)
    )
    return scores.withColumn(
        "score", F.col("target_entropy") - F.col("background_entropy")
    )


def shared_vocabulary(df: DataFrame) -> DataFrame:
    """Return each distinct token hash in ``df`` (text, in_target) with its target and background counts."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, offsets = _hash_tokens(values_of(batch["text"]))
            words, target, background = _counts(tokens, _target_mask(batch, offsets))
            yield pa.record_batch(
                {
                    "word": words.view(np.int64),
                    "target": target,
                    "background": background,
                }
            )

    texts = df.select(utf8("text").alias("text"), "in_target")
    batch_counts = texts.mapInArrow(
        count_tokens, "word bigint, target int, background int"
    )
    return batch_counts.groupBy("word").agg(
        F.sum("target").alias("target"), F.sum("background").alias("background")
    )


def _hash_tokens(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    hashes, sizes = [], []
    for chunk in pieces(texts):
        words = chunk.words(WORD_PUNCTUATION_CLASSES)
        hashes.append(np.insert(words.hashes, words.bounds[1:], _END))
        sizes.append(np.diff(words.bounds) + 1)
    return np.concatenate(hashes), sizes_to_offsets(np.concatenate(sizes))


def _hash_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length up to ``order`` with the hashes of the n-grams ending at each token."""
    ngrams = tokens
    yield 1, ngrams
    for length in range(2, order + 1):
        ngrams = combine_hashes(_shift_right(ngrams, offsets, _START + length), tokens)
        yield length, ngrams


def _shift_right(
    values: np.ndarray, offsets: np.ndarray, fill_value: np.generic
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _target_mask(batch: pa.Table | pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
    return np.repeat(
        batch["in_target"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )


def _counts(
    ngrams: np.ndarray, in_target: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes in ascending order, with their target and background counts."""
    keys, background = np.unique(ngrams, return_counts=True)
    target_keys, target_counts = np.unique(ngrams[in_target], return_counts=True)
    target = np.zeros(len(keys), np.int32)
    target[np.searchsorted(keys, target_keys)] = target_counts
    return keys, target, background.astype(np.int32)


def _count_in_block(block: pa.Table, order: int, n_shards: int) -> pa.Table:
    tokens, offsets = _hash_tokens(decompress(block["text"]))
    in_target = _target_mask(block, offsets)
    requests = []
    for length, ngrams in _hash_ngrams(tokens, offsets, order):
        keys, target, background = _counts(ngrams, in_target)
        shards, shard_offsets = shard_runs(
            ((keys >> 32) * n_shards >> 32).astype(np.int32)
        )
        request = {
            "block": pa.repeat(block["block"][0], len(shards)),
            "shard": shards,
            "length": np.full(len(shards), length, np.int32),
            "keys": pack(
                keys.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES], shard_offsets
            ),
            "target": pack(target, shard_offsets),
            "background": pack(background, shard_offsets),
        }
        requests.append(pa.table(request))
    return pa.concat_tables(requests)


def _sum_over_blocks(requests: pa.Table) -> pa.Table:
    """Replace per-block counts with corpus-wide totals, stored as float32 to avoid overflow."""
    key_bytes, offsets = unpack(requests["keys"], (np.uint8, _KEY_BYTES))
    ranks = _dense_ranks(
        np.pad(key_bytes, [(0, 0), (0, 8 - _KEY_BYTES)]).view(np.uint64).ravel()
    )
    global_counts = requests.select(["block", "shard", "length"])
    for model in ("target", "background"):
        totals = np.bincount(ranks, unpack(requests[model], np.int32)[0]).astype(
            np.float32
        )
        global_counts = global_counts.append_column(model, pack(totals[ranks], offsets))
    return global_counts


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key, using half the memory of ``np.unique``."""
    sort_indices = np.argsort(keys)
    sorted_keys = keys[sort_indices]
    ranks = np.zeros(len(keys), np.int32)
    ranks[sort_indices[1:]] = np.cumsum(
        sorted_keys[1:] != sorted_keys[:-1], dtype=np.int32
    )
    return ranks


def _score_block(
    block: pa.Table, global_counts: pa.Table, params: _ModelParams
) -> pa.Table:
    tokens, offsets = _hash_tokens(decompress(block["text"]))
    ranks = [
        _dense_ranks(ngrams)
        for _, ngrams in _hash_ngrams(tokens, offsets, params.order)
    ]
    del tokens
    global_counts = global_counts.sort_by(
        [("length", "ascending"), ("shard", "ascending")]
    )
    count_offsets = sizes_to_offsets([rank.max() + 1 for rank in ranks])

    def compute_entropy(
        model: str, self_count: np.ndarray | int, total_tokens: int
    ) -> np.ndarray:
        counts, _ = unpack(global_counts[model], np.float32)
        per_token_counts = (
            counts[start:][rank] for start, rank in zip(count_offsets, ranks)
        )
        probabilities = _probabilities(
            per_token_counts, self_count, offsets, total_tokens, params
        )
        return -np.add.reduceat(
            np.log2(probabilities, out=probabilities), offsets[:-1]
        ) / np.diff(offsets)

    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_tokens": np.diff(offsets),
            "target_entropy": compute_entropy(
                "target", _target_mask(block, offsets), params.target_tokens
            ),
            "background_entropy": compute_entropy(
                "background", 1, params.background_tokens
            ),
        }
    )


def _probabilities(
    counts: Iterator[np.ndarray],
    self_count: np.ndarray | int,
    offsets: np.ndarray,
    total: int,
    params: _ModelParams,
) -> np.ndarray:
    """Compute each token's smoothed probability from its per-order n-gram counts, excluding ``self_count``."""
    scale = params.target_tokens / max(total, 1)

    def adjust_count(count: np.ndarray | int) -> np.ndarray:
        return np.subtract(count, self_count, dtype=np.float64) * scale

    lower_order_counts = next(counts)
    n_texts = lower_order_counts[-1]
    probabilities = (adjust_count(lower_order_counts) + 1) / (
        adjust_count(total) + params.vocabulary_size
    )
    for ngram_counts in counts:
        probabilities *= params.prior
        probabilities += adjust_count(ngram_counts)
        probabilities /= (
            adjust_count(_shift_right(lower_order_counts, offsets, n_texts))
            + params.prior
        )
        lower_order_counts = ngram_counts
    return probabilities
