"""Latent semantic analysis of passages: hashed TF-IDF and a randomised SVD (Halko, Martinsson and Tropp, 2011).

Passages are sliding windows of 32 words with a stride of 16, so they cover the whole text with 50% overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftworks.llm.blocks import pack, unpack
from siftworks.llm.buffers import (
    Texts,
    Words,
    sizes_to_offsets,
    offsets_to_segment_ids,
    pieces,
    utf8,
    values_of,
)
from siftworks.session import share

WINDOW, STRIDE = 32, 16

_LETTERS_AND_DIGITS = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))
_OVERSAMPLING = 16
_SEED = 42
# Number of row blocks used to sum the dense per-task products.
_STRIPES = 8
# Terms that occur more often than this in a chunk of text are summed individually.
_FREQUENT = 48
_CACHED_ROWS = 512


@dataclass(frozen=True)
class Passages:
    """The passages in a batch of texts, each identified by its text index and the index of its first word."""

    words: Words
    owners: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Passages:
        """Split texts into passages. Only a text's last passage may be short, and a text without words has none."""
        words = split_words(texts)
        n_strides = -(-np.diff(words.bounds) // STRIDE)
        offsets = sizes_to_offsets(np.where(n_strides > 1, n_strides - 1, n_strides))
        text_ids = offsets_to_segment_ids(offsets)
        return cls(
            words,
            text_ids,
            words.bounds[text_ids]
            + STRIDE * (np.arange(len(text_ids)) - offsets[text_ids]),
        )

    def places(
        self, selection: np.ndarray | slice = slice(None), margin: int = 0
    ) -> np.ndarray:
        """Return a row of word indices per passage, extended by ``margin`` on each side; -1 outside the text."""
        indices = self.firsts[selection, None] + np.arange(-margin, WINDOW + margin)
        text_ids = self.owners[selection, None]
        indices[
            (indices < self.words.bounds[text_ids])
            | (indices >= self.words.bounds[text_ids + 1])
        ] = -1
        return indices

    def terms(self, n_terms: int) -> np.ndarray:
        """Return the sorted hashed terms of each passage. Short passages are padded with the term ``n_terms``."""
        terms = np.append(
            ((self.words.hashes >> 32) * n_terms >> 32).astype(np.int32),
            np.int32(n_terms),
        )
        return np.sort(terms[self.places()], axis=1)


def normalize_text(text: Column | str) -> Column:
    """Lowercase text for comparison."""
    return F.lower(text)


def split_words(texts: Texts) -> Words:
    """Split texts into alphanumeric words. Beyond ASCII, U+0080 to U+00BF and U+2000 to U+203F are punctuation."""
    classes = texts.classes(_LETTERS_AND_DIGITS)
    raw = np.frombuffer(texts.raw, np.uint8)
    e2_offsets = np.flatnonzero(raw == 0xE2)
    for starts, length in (
        (np.flatnonzero(raw == 0xC2), 2),
        (e2_offsets[raw[e2_offsets + 1] == 0x80], 3),
    ):
        classes[starts[:, None] + np.arange(length)] = 0
    return texts.runs(classes)


def passage_frequencies(docs: DataFrame, n_terms: int) -> np.ndarray:
    """Count the passages in ``docs`` that contain each term. The last entry is the total number of passages."""

    def count_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_terms + 1, np.int64)
        for texts in pieces(
            text for batch in batches for text in values_of(batch["text"])
        ):
            terms = Passages.of(texts).terms(n_terms)
            counts[:-1] += np.bincount(
                terms[np.diff(terms, prepend=np.int32(-1)) > 0], minlength=n_terms + 1
            )[:-1]
            counts[-1] += len(terms)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial = docs.select(utf8(normalize_text("text")).alias("text")).mapInArrow(
        count_passages, "term bigint, count bigint"
    )
    totals = partial.groupBy("term").agg(F.sum("count")).toArrow()
    counts = np.zeros(n_terms + 1, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def inverse_frequencies(frequencies: np.ndarray) -> np.ndarray:
    """Return the smoothed IDF weight of each term. The padding term has weight 0."""
    return np.append(np.log((frequencies[-1] + 2) / (frequencies[:-1] + 1)), 0).astype(
        np.float32
    )


def tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each passage's TF-IDF vector. A count n is squared by summing the first n odd numbers."""
    columns = np.ascontiguousarray(terms.T)
    squared_idf = np.square(idf)[columns]
    odd_factor = np.ones(len(terms), np.float32)
    total = squared_idf[0]
    for position in range(1, WINDOW):
        odd_factor = (odd_factor + 1) * (columns[position] == columns[position - 1]) + 1
        total += odd_factor * squared_idf[position]
    return np.sqrt(total)


def project(terms: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Sum the term vectors of each passage."""
    total = np.zeros((len(terms), term_vectors.shape[1]), np.float32)
    for start in range(0, len(terms), _CACHED_ROWS):
        chunk = total[start : start + _CACHED_ROWS]
        for column in terms[start : start + _CACHED_ROWS].T:
            chunk += term_vectors.take(column, axis=0)
    return total


def passage_rows(docs: DataFrame, n_terms: int) -> DataFrame:
    """Return the TF-IDF matrix in sparse form, with one row of packed terms per passage."""

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in pieces(
            text for batch in batches for text in values_of(batch["text"])
        ):
            terms = Passages.of(texts).terms(n_terms)
            yield pa.record_batch({"terms": pack(terms, np.arange(len(terms) + 1))})

    return docs.select(utf8(normalize_text("text")).alias("text")).mapInArrow(
        split_passages, "terms binary"
    )


def right_singular_vectors(
    df: DataFrame, idf: np.ndarray, rank: int, power_iterations: int = 1
) -> np.ndarray:
    """Return the top right singular vectors, shaped terms by ``rank``, of the passage TF-IDF matrix A.

    Each row of ``df`` holds the packed ``terms`` of one passage or a lowercased UTF-8 ``text`` to split into
    passages, and the ``length`` to scale their vectors to. Executors multiply a random basis by A'A, with one scan
    for each of the ``power_iterations``. The last product gives the Nystrom approximation of A'A, whose eigenvectors
    are returned. Only matrices the size of the basis are collected to the driver.
    """
    basis = np.random.default_rng(_SEED).standard_normal(
        (len(idf), rank + _OVERSAMPLING), np.float32
    )
    for _ in range(power_iterations - 1):
        basis = _orthonormalize(_gram_product(df, idf, basis))
    product = _gram_product(df, idf, basis).astype(np.float64)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
    gram_factor = product @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.ascontiguousarray(_orthonormalize(gram_factor)[:, ::-1][:, :rank])


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space by ascending singular value; narrower if rank-deficient."""
    matrix = matrix.astype(np.float64, copy=False)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    is_significant = eigenvalues > 1e-10 * eigenvalues[-1]
    return (
        matrix
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]))
    ).astype(np.float32)


def _add_to_terms(sums: np.ndarray, terms: np.ndarray, vectors: np.ndarray) -> None:
    """Add each passage's vector to the ``sums`` of each of its terms: the transpose of :func:`project`."""
    passages = (
        np.argsort(terms.ravel().astype(np.min_scalar_type(len(sums))), kind="stable")
        // WINDOW
    )
    counts = np.bincount(terms.ravel())
    offsets = sizes_to_offsets(counts)
    for term in np.flatnonzero(counts > _FREQUENT):
        sums[term] += np.ones(counts[term], np.float32) @ vectors.take(
            passages[offsets[term] : offsets[term + 1]], 0
        )
    rare = np.flatnonzero((counts > 0) & (counts <= _FREQUENT))
    rare = rare[np.argsort(-counts[rare].astype(np.int16), kind="stable")]
    counts = counts[rare]
    starts = offsets[rare]
    total = np.zeros((len(rare), vectors.shape[1]), np.float32)
    for occurrence in range(counts.max(initial=0)):
        n_active = np.count_nonzero(counts > occurrence)
        total[:n_active] += vectors.take(
            passages[starts[:n_active] + occurrence], axis=0
        )
    sums[rare] += total


def _weighted_terms(
    batch: pa.RecordBatch, n_terms: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the terms and target vector lengths of the passages in ``batch``, one chunk at a time."""
    if "terms" in batch.schema.names and len(
        packed := batch.select(["terms", "length"]).drop_null()
    ):
        yield unpack(packed["terms"], (np.int32, WINDOW))[0], packed[
            "length"
        ].to_numpy()
    if "text" in batch.schema.names:
        lengths = batch["length"].to_numpy()
        for texts in pieces(text or b"" for text in values_of(batch["text"])):
            passages = Passages.of(texts)
            yield passages.terms(n_terms), lengths[passages.owners]
            lengths = lengths[len(texts) :]


def _gram_product(df: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute A'A times ``basis``. Per-task products are summed in a fixed order, so the result is deterministic."""
    broadcast_basis = share(df.sparkSession, idf[:, None] * basis)
    offsets = np.linspace(0, len(idf), _STRIPES + 1).astype(np.int64)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(broadcast_basis.value)
        for batch in batches:
            for terms, lengths in _weighted_terms(batch, len(idf) - 1):
                vectors = project(terms, broadcast_basis.value)
                vectors *= np.square(lengths / tfidf_norms(terms, idf)).astype(
                    np.float32
                )[:, None]
                _add_to_terms(product, terms, vectors)
        task = pa.repeat(TaskContext.get().partitionId(), _STRIPES)
        stripe = np.arange(_STRIPES, dtype=np.int32)
        yield pa.record_batch(
            {"task": task, "stripe": stripe, "values": pack(product, offsets)}
        )

    def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for stripe, values in zip(
                values_of(batch["stripe"]), values_of(batch["values"])
            ):
                totals[stripe] = totals.get(stripe, np.float64(0)) + np.frombuffer(
                    values, np.float32
                )
        for stripe, total in totals.items():
            yield pa.record_batch(
                {"stripe": [stripe], "values": [total.astype(np.float32).tobytes()]}
            )

    partials = df.mapInArrow(
        multiply, "task bigint, stripe int, values binary"
    ).repartitionById(_STRIPES, "stripe")
    sums = (
        partials.sortWithinPartitions("task")
        .mapInArrow(sum_partials, "stripe bigint, values binary")
        .toArrow()
    )
    broadcast_basis.unpersist()
    return idf[:, None] * unpack(sums.sort_by("stripe")["values"], np.float32)[
        0
    ].reshape(basis.shape)
