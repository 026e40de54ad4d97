"""Similarity metrics for candidate and reference texts: ROUGE, BLEU and greedy embedding matching.

Input pairs have ``candidate`` and ``reference`` columns, a ``copies`` count used as the row weight,
and the ``keys`` that scores are grouped by. Texts are compared in full, without truncation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftworks.functions import text
from siftworks.functions.arrays import as_matrix
from siftworks.functions.stats import is_finite, ratio
from siftworks.operators.frames import with_columns_once
from siftworks.operators.lookups import join_lookup
from siftworks.session import repartition_by_keys

BLEU_ORDER = 4
_SIDES = ("candidate", "reference")
_TERM_CHUNK = 1024


def rouge(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute mean ROUGE-1, ROUGE-2 and ROUGE-L F1 scores (0-100) on lowercased words."""
    tokenized_df = _tokenize_pairs(pairs, keys, text.lower_words)
    overlap_df = _with_ngram_matches(
        tokenized_df.withColumn("common", _longest_common_subsequence(*_SIDES)), 2
    )

    def mean_f1(overlap_col: str, n: int) -> Column:
        return 100 * _weighted_mean(
            ratio(
                2 * F.col(overlap_col),
                _ngram_count("candidate", n) + _ngram_count("reference", n),
            )
        )

    return overlap_df.groupBy(*keys).agg(
        F.sum("copies").alias("n_pairs"),
        mean_f1("matched_1", 1).alias("rouge1"),
        mean_f1("matched_2", 2).alias("rouge2"),
        mean_f1("common", 1).alias("rouge_l"),
    )


def bleu(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute unsmoothed, case-sensitive corpus BLEU and its components. Tokens are words or single symbols."""
    token_pattern = F.lit(f"{text.WORD_CHARACTER}+|[^{text.SPACE}]")
    tokenized_df = _tokenize_pairs(
        pairs, keys, lambda side: F.regexp_extract_all(side, token_pattern, 0)
    )
    overlap_df = _with_ngram_matches(tokenized_df, BLEU_ORDER)

    def weighted_sum(value: Column) -> Column:
        return F.sum(value * F.col("copies"))

    ngram_orders = range(1, BLEU_ORDER + 1)
    corpus_stats = overlap_df.groupBy(*keys).agg(
        F.sum("copies").alias("n_pairs"),
        *[
            weighted_sum(F.col(f"{side}_length")).alias(f"{side}_length")
            for side in _SIDES
        ],
        *[
            ratio(
                weighted_sum(F.col(f"matched_{n}")),
                weighted_sum(_ngram_count("candidate", n)),
            ).alias(f"precision_{n}")
            for n in ngram_orders
        ],
    )
    length_ratio = F.try_divide("reference_length", "candidate_length")
    brevity_penalty = F.when(length_ratio.isNull(), 0.0).otherwise(
        F.least(F.lit(1.0), F.exp(1 - length_ratio))
    )
    score = 100 * brevity_penalty
    for n in ngram_orders:
        score *= F.col(f"precision_{n}") ** (1 / BLEU_ORDER)
    return corpus_stats.withColumns({"brevity": brevity_penalty, "bleu": score})


def embedding_match(
    pairs: DataFrame, keys: Sequence[str], word_vectors: DataFrame, embedding_dim: int
) -> DataFrame:
    """Compute mean precision, recall and F1 by matching each word to the most similar word in the other text.

    Words are ignored unless their ``embedding`` is a nonzero vector of ``embedding_dim`` finite values.
    """
    embedding = F.col("embedding")
    is_finite_nonzero = F.forall(embedding, is_finite) & F.exists(
        embedding, lambda x: x != 0
    )
    valid_vectors = word_vectors.filter(
        (F.size(embedding) == embedding_dim) & is_finite_nonzero
    )
    tokenized_df = _tokenize_pairs(pairs, keys, text.lower_words)
    term_counts = _term_counts(tokenized_df, F.col("candidate"), F.col("reference"))
    word_struct = F.when(
        embedding.isNotNull(), F.struct("in_candidate", "in_reference", embedding)
    )
    scored_df = (
        join_lookup(
            term_counts, valid_vectors.select("term", "embedding"), "term", "left"
        )
        .groupBy("pair", "copies", *keys)
        .agg(F.collect_list(word_struct).alias("words"))
        .withColumn("match", _greedy_match("words"))
    )
    precision = F.col("match.precision")
    recall = F.col("match.recall")
    f1 = F.when(
        (precision > 0) & (recall > 0), 2 * precision * recall / (precision + recall)
    ).otherwise(0.0)
    return scored_df.groupBy(*keys).agg(
        F.sum("copies").alias("n_pairs"),
        _weighted_mean(precision).alias("precision"),
        _weighted_mean(recall).alias("recall"),
        _weighted_mean(f1).alias("f1"),
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("copies")) / F.sum("copies")


def _ngram_count(side: str, n: int) -> Column:
    return F.greatest(F.col(f"{side}_length") - (n - 1), F.lit(0))


def _tokenize_pairs(
    pairs: DataFrame, keys: Sequence[str], tokenize: Callable[[str], Column]
) -> DataFrame:
    """Deduplicate and tokenize pairs, repartitioning by ``pair`` first so that tokens are never shuffled."""
    hashed_df = pairs.select(
        *keys, *_SIDES, "copies", text.digest(F.to_json(F.array(*_SIDES))).alias("pair")
    )
    deduplicated_df = hashed_df.groupBy("pair", *keys, *_SIDES).agg(
        F.sum("copies").alias("copies")
    )
    tokenized_df = with_columns_once(
        repartition_by_keys(deduplicated_df, "pair"),
        **{side: tokenize(side) for side in _SIDES},
    )
    return tokenized_df.withColumns(
        {f"{side}_length": F.size(side).cast("long") for side in _SIDES}
    )


def _term_counts(
    tokenized_df: DataFrame, candidate: Column, reference: Column
) -> DataFrame:
    """Count each ``term`` per pair as ``in_candidate`` and ``in_reference``; empty pairs keep one row."""
    passthrough_cols = [
        column for column in tokenized_df.columns if column not in _SIDES
    ]
    exploded_df = with_columns_once(
        tokenized_df, candidate=candidate, reference=reference
    ).select(
        *passthrough_cols,
        F.size("candidate").alias("_size"),
        F.posexplode_outer(F.concat(*_SIDES)).alias("_place", "term"),
    )
    is_candidate = F.col("_place") < F.col("_size")
    return exploded_df.groupBy(*passthrough_cols, "term").agg(
        F.count_if(is_candidate).alias("in_candidate"),
        F.count_if(~is_candidate).alias("in_reference"),
    )


def _with_ngram_matches(tokenized_df: DataFrame, max_order: int) -> DataFrame:
    """Replace the token arrays with ``matched_<n>``, the clipped count of n-grams shared by both texts."""
    ngram_orders = range(1, max_order + 1)
    ngrams = [
        F.concat(*[text.ngrams(F.col(side), n) for n in ngram_orders])
        for side in _SIDES
    ]
    ngram_order = F.length("term") - F.length(F.replace("term", F.lit(" "))) + 1
    clipped_count = F.least("in_candidate", "in_reference")
    return (
        _term_counts(tokenized_df, *ngrams)
        .groupBy(*[column for column in tokenized_df.columns if column not in _SIDES])
        .agg(
            *[
                F.sum(F.when(ngram_order == n, clipped_count).otherwise(0)).alias(
                    f"matched_{n}"
                )
                for n in ngram_orders
            ]
        )
    )


def _longest_common_subsequence(left_col: str, right_col: str) -> Column:
    """Compute the LCS length with a bit-parallel algorithm that stores each DP row as an integer (Hyyrö 2004)."""

    def lcs_length(a: list[str], b: list[str]) -> int:
        b_tokens, position_masks = set(b), {}
        for position, token in enumerate(a):
            if token in b_tokens:
                position_masks[token] = position_masks.get(token, 0) | 1 << position
        full_mask = dp_row = (1 << len(a)) - 1
        for token in b:
            match_bits = dp_row & position_masks.get(token, 0)
            dp_row = (dp_row + match_bits | dp_row - match_bits) & full_mask
        return len(a) - dp_row.bit_count()

    @F.arrow_udf("bigint")
    def lcs_length_udf(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(map(lcs_length, a.to_pylist(), b.to_pylist()), pa.int64())

    return lcs_length_udf(left_col, right_col)


def _greedy_match(words_col: str) -> Column:
    """Compute precision and recall as the mean of each word's highest cosine similarity in the other text."""

    def mean_max_similarity(
        vectors: np.ndarray, source_counts: np.ndarray, target_counts: np.ndarray
    ) -> float:
        if not source_counts.any() or not target_counts.any():
            return 0.0
        source = vectors[source_counts > 0]
        target = vectors[target_counts > 0].T
        max_similarities = [
            (source[i : i + _TERM_CHUNK] @ target).max(axis=1)
            for i in range(0, len(source), _TERM_CHUNK)
        ]
        return float(
            np.concatenate(max_similarities)
            @ source_counts[source_counts > 0]
            / source_counts.sum()
        )

    @F.arrow_udf("precision double, recall double")
    def greedy_match_udf(word_lists: pa.Array) -> pa.Array:
        in_candidate, in_reference, embeddings = word_lists.flatten().flatten()
        vectors = as_matrix(embeddings).astype(float)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        offsets = np.cumsum(word_lists.value_lengths().to_numpy())[:-1]
        pairs = zip(
            *[
                np.split(column, offsets)
                for column in (
                    vectors,
                    in_candidate.to_numpy(),
                    in_reference.to_numpy(),
                )
            ]
        )
        return pa.array(
            [
                {
                    "precision": mean_max_similarity(v, c, r),
                    "recall": mean_max_similarity(v, r, c),
                }
                for v, c, r in pairs
            ]
        )

    return greedy_match_udf(words_col)
