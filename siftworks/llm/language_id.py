"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Teahan, 2000).

Each language has a tree of byte contexts. A byte is encoded in its longest context. If it is unseen there,
an escape backs off to the next shorter context, down to a uniform distribution over the remaining bytes.
Escapes use method C with exclusion. The model is static, so a text's code length does not depend on other
texts. The predicted language is the one with the shortest code length.

A byte n-gram is stored as a big-endian integer with a leading 1 bit that marks its length. Shifting it
right by eight bits gives its context, and the empty context is 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftworks.errors import InputError
from siftworks.llm.buffers import Texts, find, map_texts, pieces, utf8, values_of
from siftworks.operators.frames import broadcast_if_small
from siftworks.operators.ordered import with_running_sums
from siftworks.session import repartition_by_keys, materialize, share

UNDETERMINED = "und"
MAX_ORDER = 6

# This byte never occurs in UTF-8, so it can safely pad the context before the start of a text.
_PADDING = 0xFF
_PIECE_BYTES = 2 << 20
_WINDOWS_AT_ONCE = 4 << 20


@dataclass(frozen=True)
class ContextTree:
    """PPM statistics for one language. Count arrays end with a sentinel 0 for lookups of unknown keys."""

    order: int
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    # For each context, the total count of its bytes in the next shorter context, excluded after an escape.
    excluded: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build the tree from byte n-grams in ascending order and their counts."""
        lengths = np.searchsorted(
            1 << 8 * np.arange(1, MAX_ORDER + 2), ngrams, side="right"
        )
        contexts, starts, n_distinct = np.unique(
            ngrams >> 8, return_index=True, return_counts=True
        )
        padded = np.append(counts, 0)
        backoff_counts = padded[find(ngrams, _last_bytes(ngrams, lengths - 1))]
        context_stats = (
            np.add.reduceat(counts, starts),
            n_distinct,
            np.add.reduceat(backoff_counts, starts),
        )
        return cls(
            int(lengths.max()) - 1,
            ngrams,
            padded,
            contexts,
            *(np.append(v, 0) for v in context_stats),
        )

    def code_lengths(self, windows: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each window of ``order + 1`` bytes."""
        bits = np.zeros(len(windows))
        pending = np.arange(len(windows))
        excluded_total = excluded_distinct = 0
        for length in range(self.order + 1, 0, -1):
            ngrams = _last_bytes(windows[pending], length)
            context = find(self.contexts, ngrams >> 8)
            count = self.counts[find(self.grams, ngrams)]
            n_distinct = self.kinds[context] - excluded_distinct
            total = self.totals[context] - excluded_total + n_distinct
            # Escaping from an unseen or fully excluded context costs zero bits.
            bits[pending] += np.log2(
                np.maximum(total, 1)
                / np.maximum(np.where(count > 0, count, n_distinct), 1)
            )
            pending = pending[count == 0]
            context = context[count == 0]
            excluded_total = self.excluded[context]
            excluded_distinct = self.kinds[context]
        bits[pending] += np.log2(256 - excluded_distinct)
        return bits


def count_contexts(
    labelled_docs: DataFrame, *, order: int = 3, sample_bytes: int = 4 << 20
) -> DataFrame:
    """Train on ``labelled_docs`` (doc_id, text, lang) and return the model as a table of lang, gram and count.

    Contexts are up to ``order`` bytes long. For each language, whole texts are sampled by hash until their
    total size reaches ``sample_bytes``. Rows without a language or a text are skipped.
    """
    if not 1 <= order <= MAX_ORDER:
        raise InputError(f"The order must lie between 1 and {MAX_ORDER}.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for texts in pieces(
                    values_of(batch["text"].filter(pc.equal(batch["lang"], lang))),
                    _PIECE_BYTES,
                ):
                    for ngrams, counts in _gram_counts(texts, order):
                        yield pa.record_batch(
                            {
                                "lang": pa.repeat(lang, len(ngrams)),
                                "gram": ngrams,
                                "count": counts,
                            }
                        )

    sample = repartition_by_keys(_sample(labelled_docs, sample_bytes), "draw").select(
        "lang", utf8("text").alias("text")
    )
    partial_counts = sample.mapInArrow(
        count_ngrams, "lang string, gram bigint, count bigint"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def identify_languages(
    docs: DataFrame, model: DataFrame, *, max_model_rows: int = 5_000_000
) -> DataFrame:
    """Assign each row of ``docs`` (doc_id, text) the language that encodes its full text in the fewest bits.

    Returns doc_id, lang_pred, score (that language's posterior under equal priors) and bits_per_byte. The
    model is broadcast. If it exceeds ``max_model_rows`` rows, ``InputError`` is raised; it is never truncated.

    Null texts, texts without letters, and all texts under an empty model get ``und`` with score 0 and null
    bits_per_byte. Ties go to the language that sorts first. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    trees = _load_trees(model, max_model_rows)
    broadcast_trees = share(docs.sparkSession, trees)

    def classify(texts: Texts) -> dict[str, np.ndarray]:
        bits = text_code_lengths(texts, list(broadcast_trees.value.values()))
        min_bits = bits.min(axis=0)
        return {
            "lang": np.array(list(broadcast_trees.value), object)[bits.argmin(axis=0)],
            "score": 1 / np.exp2(min_bits - bits).sum(axis=0),
            "bits_per_byte": min_bits / np.maximum(np.diff(texts.bounds), 1),
        }

    prediction = map_texts(
        classify,
        "lang string, score double, bits_per_byte double",
        "text",
        _PIECE_BYTES,
    )
    is_classifiable = F.col("text").rlike(r"\p{L}") & F.lit(bool(trees))
    return docs.select(
        "doc_id", F.when(is_classifiable, prediction).alias("best")
    ).select(
        "doc_id",
        F.coalesce("best.lang", F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce("best.score", F.lit(0.0)).alias("score"),
        "best.bits_per_byte",
    )


def text_code_lengths(texts: Texts, trees: list[ContextTree]) -> np.ndarray:
    """Return code lengths in bits, with a row per tree and a column per text. Duplicate windows are scored once."""
    bits = np.zeros((len(trees), len(texts)))
    for windows, text_slice, starts in _iter_windows(texts, trees[0].order):
        encoded = pa.array(windows).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy().astype(np.intp)
        valid_indices = np.flatnonzero(distinct & 0xFF != _PADDING)
        valid_indices = valid_indices[np.argsort(distinct[valid_indices])]
        for row, tree in zip(bits, trees):
            window_bits = np.zeros(len(distinct))
            window_bits[valid_indices] = tree.code_lengths(distinct[valid_indices])
            row[text_slice] += np.add.reduceat(window_bits[inverse], starts)
    return bits


def _last_bytes(ngrams: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    marker = 1 << 8 * length
    return ngrams & (marker - 1) | marker


def _iter_windows(
    texts: Texts, order: int
) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Yield chunks of sliding windows, each with the slice of texts it covers and their start offsets.

    A window is a byte and the ``order`` bytes before it. Padding also produces windows, ending in the padding byte.
    """
    padding = bytes([_PADDING]) * order
    padded = padding + padding.join(texts) + padding
    offsets = texts.bounds + order * np.arange(len(texts.bounds))
    uint64_view = np.ndarray(offsets[-1], ">u8", padded + bytes(8), strides=(1,))
    for start in range(0, len(uint64_view), _WINDOWS_AT_ONCE):
        windows = (
            uint64_view[start : start + _WINDOWS_AT_ONCE] >> 8 * (7 - order)
        ).view(np.int64)
        text_slice = slice(
            np.searchsorted(offsets, start, "right") - 1,
            np.searchsorted(offsets, start + len(windows)),
        )
        yield windows, text_slice, np.maximum(offsets[text_slice] - start, 0)


def _gram_counts(texts: Texts, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for windows, _, _ in _iter_windows(texts, order):
        distinct_windows, counts = np.unique(
            windows[windows & 0xFF != _PADDING], return_counts=True
        )
        for length in range(1, order + 2):
            ngrams, inverse = np.unique(
                _last_bytes(distinct_windows, length), return_inverse=True
            )
            yield ngrams, np.bincount(inverse, counts).astype(np.int64)


def _sample(labelled_docs: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample each language's texts in hash order, keeping those that start within the first ``sample_bytes``."""
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / float(1 << 53)
    df = labelled_docs.select(
        "lang", "text", F.octet_length("text").alias("size"), sample_key.alias("draw")
    )
    df = df.filter(F.col("lang").isNotNull() & (F.col("size") > 0))
    # Limit the sort by prefiltering to about twice the sample size, but at least a few texts.
    fraction = F.greatest(2 * sample_bytes / F.sum("size"), 32 / F.count("*"))
    fractions = broadcast_if_small(df.groupBy("lang").agg(fraction.alias("share")))
    candidates = df.join(fractions, "lang").filter(F.col("draw") < F.col("share"))
    ordered = with_running_sums(
        materialize(candidates), ["lang"], ["draw"], {"end": F.col("size")}
    )
    return ordered.filter(F.col("end") - F.col("size") < sample_bytes)


def _load_trees(model: DataFrame, max_rows: int) -> dict[str, ContextTree]:
    rows = model.select("lang", "gram", "count").limit(max_rows + 1).toArrow()
    if rows.num_rows > max_rows:
        raise InputError(
            f"The language model has more than {max_rows} rows; use a lower order or a smaller sample."
        )
    trees = {}
    for lang in sorted(rows["lang"].unique().to_pylist()):
        lang_rows = rows.filter(pc.equal(rows["lang"], lang)).sort_by("gram")
        trees[lang] = ContextTree.of(
            lang_rows["gram"].to_numpy(), lang_rows["count"].to_numpy()
        )
    return trees
