"""Flat NumPy representations of texts and their words, for vectorized processing inside Spark tasks.

A task processes text in batches of about one megabyte. A longer text gets its own batch and is never split,
so memory usage scales with the longest text rather than the partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from siftworks.functions.memory import release_memory
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

T = TypeVar("T")

CHUNK_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\v\f\r"

# Lookup tables from byte to character class. A word is a run of the same class; class 0 marks separators.
NON_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
WORD_PUNCTUATION_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 1 if byte >= 128 or chr(byte).isalnum() else 2
    for byte in range(256)
)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one contiguous UTF-8 buffer; text ``i`` is ``raw[bounds[i]:bounds[i + 1]]``."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Texts:
        """Concatenate texts into a single buffer."""
        return cls(b"".join(texts), sizes_to_offsets([len(text) for text in texts]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.raw[start:end] for start, end in pairwise(self.bounds.tolist()))

    def classes(self, class_table: bytes) -> np.ndarray:
        """Map each byte to its class in ``class_table``."""
        return np.frombuffer(bytearray(self.raw).translate(class_table), np.uint8)

    def words(self, class_table: bytes) -> Words:
        """Tokenize the texts using a byte class lookup table."""
        return self.runs(self.classes(class_table))

    def runs(self, classes: np.ndarray) -> Words:
        """Tokenize the texts given per-byte ``classes``; each run of the same nonzero class is a word."""
        is_boundary = np.ones(len(classes) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(classes[boundaries[:-1]])
        starts = boundaries[word_runs]
        return Words(
            self.raw,
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, self.bounds),
        )


@dataclass(frozen=True)
class Words:
    """Word spans in ``raw``; the spans in the slice ``bounds[i]:bounds[i + 1]`` belong to text ``i``."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(self.raw, self.starts, self.ends)


def span_hashes(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each entire span, eight bytes at a time and vectorized across spans."""
    uint64_view = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = combine_hashes(
        lengths.astype(np.uint64),
        uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)],
    )
    active = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[active] - offset
        hashes[active] = combine_hashes(
            hashes[active],
            uint64_view[starts[active] + offset] & _LOW_BYTES[np.minimum(remaining, 8)],
        )
        active = active[remaining > 8]
    for span in active:
        hashes[span] = xxh64_intdigest(raw[starts[span] : ends[span]])
    return hashes


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix the next value into each running hash using the SplitMix64 finalizer."""
    mixed = hashes * _GOLDEN_RATIO + values
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: Any) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)


def batch_by_size(
    items: Iterable[T], max_size: int, size_func: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Group consecutive items into batches of total size at most ``max_size``; an oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        item_size = size_func(item) + 1
        if batch and batch_size + item_size > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += item_size
    if batch:
        yield batch


def pieces(texts: Iterable[bytes], batch_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Yield texts in batches of about ``batch_bytes`` for efficient processing."""
    release_memory()
    yield from map(Texts.of, batch_by_size(texts, batch_bytes))
    release_memory()


def values_of(column: pa.Array | pa.ChunkedArray) -> Iterator[Any]:
    """Iterate over an Arrow column, copying one value at a time into a Python object."""
    return (value.as_py() for value in column)


def utf8(text: Column | str) -> Column:
    """Encode text as valid UTF-8 bytes: null becomes empty, and invalid sequences become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit(""))).cast("binary")


def map_texts(
    func: Callable[[Texts], dict[str, Any]],
    schema: str,
    text: Column | str,
    batch_bytes: int = CHUNK_BYTES,
) -> Column:
    """Build a struct column by applying ``func`` to batches of texts; it must return every field in ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(texts: pa.Array) -> pa.Array:
        results = (func(batch) for batch in pieces(values_of(texts), batch_bytes))
        batches = [
            pa.RecordBatch.from_pydict(result, arrow_schema) for result in results
        ]
        return pa.chunked_array(
            map(pa.RecordBatch.to_struct_array, batches), pa.struct(arrow_schema)
        ).combine_chunks()

    return F.arrow_udf(apply, spark_schema)(utf8(text))
