"""Detect verbatim or paraphrased benchmark items in a corpus.

1. Each corpus passage is TF-IDF weighted and projected into a latent space.
2. A corpus passage and a benchmark passage form a candidate pair if their cosine similarity is high enough.
3. A candidate is a match if the longest common subsequence (LCS) covers most words of the benchmark
   passage, or if it covers half of them and the document also contains the item's answer.

The corpus is only scanned, never shuffled. The benchmark is broadcast in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftworks.llm import latent
from siftworks.llm.buffers import Texts, Words, pieces, utf8, values_of
from siftworks.llm.columns import unused_name
from siftworks.llm.latent import Passages, normalize_text
from siftworks.models.training import task_count
from siftworks.operators.frames import broadcast_if_small, empty, union_all
from siftworks.session import materialize, share

_MATCHES = "doc_id bigint, item_id bigint, first_word bigint, cosine double, overlap double, answer_found boolean"
_ANSWER_WORDS = 5
_COSINE_BATCH_SIZE = 1 << 19
_CANDIDATE_BATCH_SIZE = 4096
_PASSAGES_PER_TASK = 20_000


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for the benchmark contamination search.

    The SVD is fitted on the benchmark and all corpus passages, with both given the same total weight.
    Term weights and the search also cover the full corpus. ``min_cosine`` applies to full-length passages
    and is scaled down for shorter ones. A ``rank`` that is too low for the benchmark produces more false
    positive candidates but does not reduce recall. Overlap thresholds are fractions of a benchmark
    passage's words. A match needs at least ``min_words`` words, since shorter phrases recur by chance.
    """

    n_terms: int = 1 << 15
    rank: int = 64
    min_cosine: float = 0.35
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_words: int = 8
    block_bytes: int = 4 << 20


@dataclass(frozen=True)
class _Index:
    """Search index for one block of the benchmark."""

    search: SearchConfig
    idf: np.ndarray
    term_vectors: np.ndarray
    # Shape (latent dimensions, passages). Each column is scaled so that candidates have a dot product >= 1.
    queries: np.ndarray
    thresholds: np.ndarray
    words: np.ndarray
    n_words: np.ndarray
    items: np.ndarray
    item_ids: pa.Array
    answers: list[bytes]


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    answer_column: str | None = None,
) -> DataFrame:
    """Match rows of ``docs`` (doc_id, text) to the items of ``benchmark`` (item_id, text) that they contain.

    Returns doc_id, item_id, the best matching passage's first_word, cosine and overlap, and answer_found.
    If an item has no answer in ``answer_column``, its last five words are used as the answer. Case and
    punctuation are ignored. Null and empty texts never match, duplicate rows produce duplicate pairs,
    null ids are preserved, and other columns are ignored. Empty input returns no rows.
    """
    answer = F.col(answer_column) if answer_column else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", answer.alias("answer")
    )
    n_bytes = (
        items.agg(
            F.sum(F.octet_length("text") + F.zeroifnull(F.octet_length("answer")))
        ).first()[0]
        or 0
    )
    n_blocks = -(-n_bytes // config.block_bytes)
    frequencies = latent.passage_frequencies(docs, config.n_terms)
    idf = latent.inverse_frequencies(frequencies)
    corpus = _corpus_rows(docs, int(frequencies[-1]))
    match_dfs = [empty(docs.sparkSession, _MATCHES)]
    for block in range(n_blocks):
        index = _build_index(
            items.filter(F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block),
            corpus,
            idf,
            config,
        )
        if index:
            match_dfs.append(materialize(_search_corpus(docs, index)))
    return union_all(match_dfs)


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return doc_id, contaminated, n_items, and the best match's item_id and overlap for each row of ``docs``.

    Rows with the same doc_id, including null, are treated as one document.
    """
    best_match = F.max(
        F.struct("overlap", (-F.col("item_id")).alias("rank"), "item_id")
    )
    leaks = matches.groupBy(F.col("doc_id").alias("leak_id")).agg(
        F.size(F.collect_set(F.struct("item_id"))).alias("n_items"),
        best_match.alias("best"),
    )
    joined = docs.select("doc_id").join(
        broadcast_if_small(leaks), F.col("doc_id").eqNullSafe(F.col("leak_id")), "left"
    )
    return joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        F.zeroifnull("best.overlap").alias("overlap"),
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving all columns."""
    join_key = unused_name(docs, "leak_id")
    contaminated_ids = broadcast_if_small(
        matches.select(F.col("doc_id").alias(join_key))
    )
    return docs.join(
        contaminated_ids, F.col("doc_id").eqNullSafe(F.col(join_key)), "left_anti"
    )


def common_subsequence_lengths(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Compute row-wise LCS lengths of 32-value patterns and texts of any length (bit-parallel; Hyyrö, 2004)."""
    masks = np.packbits(
        texts[:, :, None] == patterns[:, None, :], axis=2, bitorder="little"
    ).view("<u4")[:, :, 0]
    unmatched = np.full(len(patterns), 0xFFFFFFFF, np.uint32)
    for mask in masks.T:
        unmatched = (unmatched + (unmatched & mask)) | (unmatched & ~mask)
    return np.bitwise_count(~unmatched)


def _corpus_rows(docs: DataFrame, n_passages: int) -> DataFrame:
    """Prepare all texts as SVD input, weighted so that the squared norms of their passages sum to 1."""
    n_partitions = task_count(
        docs.sparkSession, n_passages, _PASSAGES_PER_TASK, tasks_per_core=1
    )
    row_norm = F.lit(max(n_passages, 1) ** -0.5)
    return docs.select(
        utf8(normalize_text("text")).alias("text"), row_norm.alias("length")
    ).coalesce(n_partitions)


def _build_index(
    items: DataFrame, corpus: DataFrame, idf: np.ndarray, config: SearchConfig
) -> _Index | None:
    table = items.select(
        "item_id",
        *[utf8(normalize_text(name)).alias(name) for name in ("text", "answer")],
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    passages = Passages.of(Texts.of(table["text"].to_pylist()))
    if not len(passages.owners):
        return None
    item_rows = latent.passage_rows(items, config.n_terms).withColumn(
        "length", F.lit(len(passages.owners) ** -0.5)
    )
    svd_rows = corpus.unionByName(materialize(item_rows), allowMissingColumns=True)
    term_vectors = idf[:, None] * latent.right_singular_vectors(
        svd_rows, idf, config.rank
    )

    terms = passages.terms(config.n_terms)
    positions = passages.places()
    vectors = (
        latent.project(terms, term_vectors) / latent.tfidf_norms(terms, idf)[:, None]
    )
    n_words = (positions >= 0).sum(axis=1)
    thresholds = config.min_cosine * np.sqrt(n_words / latent.WINDOW)
    # Projection retains only part of the squared norm. Divide by it so an exact copy has cosine 1 at any rank.
    retained_fraction = np.maximum(np.square(vectors).sum(axis=1), 1e-9)
    scales = (n_words >= config.min_words) / (retained_fraction * thresholds)
    return _Index(
        config,
        idf,
        term_vectors,
        queries=np.ascontiguousarray(vectors.T * scales, np.float32),
        thresholds=thresholds,
        words=np.where(positions >= 0, passages.words.hashes[positions], 0),
        n_words=n_words,
        items=passages.owners,
        item_ids=table["item_id"].combine_chunks(),
        answers=_hash_answers(
            passages.words, latent.split_words(Texts.of(table["answer"].to_pylist()))
        ),
    )


def _get_word_hashes(words: Words, text_idx: int) -> np.ndarray:
    return words.hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]


def _hash_answers(texts: Words, answers: Words) -> list[bytes]:
    return [
        _get_word_hashes(answers, item_idx).tobytes()
        or _get_word_hashes(texts, item_idx)[-_ANSWER_WORDS:].tobytes()
        for item_idx in range(len(texts.bounds) - 1)
    ]


def _search_corpus(docs: DataFrame, index: _Index) -> DataFrame:
    broadcast_index = share(docs.sparkSession, index)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in pieces(values_of(batch["text"])):
                if matches := list(
                    _find_matches(Passages.of(texts), broadcast_index.value)
                ):
                    text_indices, item_indices, *metrics = map(np.array, zip(*matches))
                    ids = batch["doc_id"].take(
                        offset + text_indices
                    ), broadcast_index.value.item_ids.take(item_indices)
                    column_names = [
                        "doc_id",
                        "item_id",
                        "first_word",
                        "cosine",
                        "overlap",
                        "answer_found",
                    ]
                    yield pa.record_batch([*ids, *metrics], column_names)
                offset += len(texts)

    return docs.select(
        F.col("doc_id").cast("long"), utf8(normalize_text("text")).alias("text")
    ).mapInArrow(scan, _MATCHES)


def _find_candidates(
    passages: Passages, index: _Index
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of candidates as (corpus passage indices, benchmark passage indices, cosine similarities)."""
    terms = passages.terms(index.search.n_terms)
    norms = latent.tfidf_norms(terms, index.idf)
    step = max(_COSINE_BATCH_SIZE // len(index.items), 64)
    for start in range(0, len(terms), step):
        vectors = (
            latent.project(terms[start : start + step], index.term_vectors)
            / norms[start : start + step, None]
        )
        dot_products = vectors @ index.queries
        candidates = np.flatnonzero(dot_products >= 1)
        for offset in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
            rows, queries = np.divmod(
                candidates[offset : offset + _CANDIDATE_BATCH_SIZE], len(index.items)
            )
            yield start + rows, queries, np.minimum(
                dot_products[rows, queries] * index.thresholds[queries], 1
            )


def _find_matches(
    passages: Passages, index: _Index
) -> Iterator[tuple[int, int, int, float, float, bool]]:
    """Yield (text index, item index, first_word, cosine, overlap, answer_found) for each verified match."""
    config = index.search
    words = passages.words
    best_matches = {}
    for rows, queries, cosines in _find_candidates(passages, index):
        positions = passages.places(rows, margin=latent.STRIDE)
        lcs = common_subsequence_lengths(
            index.words[queries], np.where(positions >= 0, words.hashes[positions], 1)
        )
        overlaps = np.where(lcs >= config.min_words, lcs / index.n_words[queries], 0)
        for i in np.flatnonzero(
            overlaps >= min(config.min_overlap, config.min_overlap_with_answer)
        ):
            pair = passages.owners[rows[i]], index.items[queries[i]]
            best_matches[pair] = max(
                best_matches.get(pair, ()),
                (overlaps[i], -passages.firsts[rows[i]], cosines[i]),
            )
    for (text_idx, item_idx), (overlap, negated_start, cosine) in best_matches.items():
        has_answer = (
            index.answers[item_idx] in _get_word_hashes(words, text_idx).tobytes()
        )
        if overlap >= config.min_overlap or has_answer:
            yield text_idx, item_idx, -negated_start - words.bounds[
                text_idx
            ], cosine, overlap, has_answer
