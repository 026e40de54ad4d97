"""Test cross-entropy difference against dictionary-based reference n-gram models."""

import math
import re
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from siftworks.llm.cross_entropy import cross_entropy_difference
from siftworks.llm.jobs import document_entropy_scores
from tests.llm.corpora import frame, make_edge_case_rows, generate_text
from tests.support import (
    assert_same_rows,
    index_by_key,
    records,
    sample_dir,
    read_sample_rows,
)

PRIOR = 5.0


def reference_tokenize(text):
    return re.findall(
        r"[0-9A-Za-z\x80-\U0010ffff]+|[^0-9A-Za-z\x80-\U0010ffff \t-\r]+", text or ""
    ) + ["</s>"]


def ngrams_per_token(text, order):
    """Return the n-grams ending at each token, shortest first."""
    padded = ["<s>"] * (order - 1) + reference_tokenize(text)
    return [
        [tuple(padded[end - n : end]) for n in range(1, order + 1)]
        for end in range(order, len(padded) + 1)
    ]


def expected_scores(rows, is_target, order):
    corpus = [
        (doc_id, ngrams_per_token(text, order), is_target(doc_id))
        for doc_id, text in rows
    ]
    vocabulary = {grams[0] for _, doc_grams, _ in corpus for grams in doc_grams}
    n_target_tokens = sum(
        len(doc_grams) for _, doc_grams, in_target in corpus if in_target
    )

    def compute_entropies(train_filter):
        counts = Counter(
            gram
            for _, doc_grams, in_target in corpus
            if train_filter(in_target)
            for grams in doc_grams
            for gram in grams
        )
        contexts = Counter(gram[:-1] for gram in counts.elements())
        scale = n_target_tokens / max(contexts[()], 1)
        for _, doc_grams, in_target in corpus:
            bits, in_training = 0, train_filter(in_target)
            for unigram, *higher_order_grams in doc_grams:
                p = (scale * (counts[unigram] - in_training) + 1) / (
                    scale * (contexts[()] - in_training) + len(vocabulary)
                )
                for gram in higher_order_grams:
                    p = (scale * (counts[gram] - in_training) + PRIOR * p) / (
                        scale * (contexts[gram[:-1]] - in_training) + PRIOR
                    )
                bits -= math.log2(p)
            yield bits / len(doc_grams)

    return [
        {
            "doc_id": doc_id,
            "n_tokens": len(doc_grams),
            "target_entropy": a,
            "background_entropy": b,
            "score": a - b,
        }
        for (doc_id, doc_grams, _), a, b in zip(
            corpus, compute_entropies(bool), compute_entropies(lambda _: True)
        )
    ]


@pytest.mark.parametrize(("order", "long_words"), [(1, 200_000), (2, 2000), (3, 2000)])
def test_scores_match_reference_models(spark, order, long_words):
    rows = [(i, generate_text(60, i % 40)) for i in range(60)] + make_edge_case_rows(
        long_words
    )
    scores = cross_entropy_difference(
        frame(spark, rows), F.col("doc_id") % 3 == 0, order=order, prior=PRIOR
    )
    assert_same_rows(
        scores,
        expected_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0, order
        ),
    )


def test_scores_are_independent_of_block_size_and_shuffle_is_reused(spark):
    docs = frame(spark, [(i, generate_text(60, i)) for i in range(60)])
    small_block_scores = cross_entropy_difference(
        docs, F.col("doc_id") < 30, block_bytes=1000
    )
    assert_same_rows(
        small_block_scores,
        records(cross_entropy_difference(docs, F.col("doc_id") < 30)),
        tolerance=1e-12,
    )
    small_block_scores.collect()
    assert (
        "ReusedExchange"
        in small_block_scores._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_target_scores_zero_and_empty_input_returns_no_rows(spark):
    scores = cross_entropy_difference(
        frame(spark, make_edge_case_rows(50)), F.lit(None).cast("boolean")
    )
    assert {row["score"] for row in records(scores)} == {0.0}
    assert records(cross_entropy_difference(frame(spark, []), F.lit(True))) == []


def test_low_quality_scores_worse_than_high_quality_outside_target(spark):
    scores = index_by_key(document_entropy_scores(spark, sample_dir()), "doc_id")
    labels = read_sample_rows("labels")
    assert len(scores) == len(read_sample_rows("documents"))
    high_quality_scores = [
        scores[row["doc_id"]]["score"]
        for row in labels
        if row["quality"] and row["toxic"]
    ]
    low_quality_scores = [
        scores[row["doc_id"]]["score"] for row in labels if not row["quality"]
    ]
    assert mean(a < b for a in high_quality_scores for b in low_quality_scores) > 0.9
