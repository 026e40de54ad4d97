"""Join every word of a corpus with a lookup table that is too large to broadcast.

Exploding to one row per occurrence would shuffle many times the corpus size, with heavy skew on frequent words.
Instead, documents are partitioned into blocks, and the table's keys into the same number of shards:

1. each block deduplicates its keys and sends each one to the key's shard;
2. each shard looks up the keys and returns the results in request order;
3. each block receives its results and maps them back to the positions of the keys.

All data from one block to one shard is shuffled as a single row of packed arrays. Even a hot key reaches its
shard at most once per block, and neither block size nor shard size grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from siftworks.llm.buffers import sizes_to_offsets, utf8, values_of
from siftworks.session import parallelism

BLOCK_BYTES = 16 << 20

_ROW_BYTES = 32
# With more blocks than this, a task processes multiple blocks sequentially.
_MAX_TASKS = 50_000


@dataclass(frozen=True)
class Blocks:
    """Documents partitioned by ``block``, with ``text`` compressed; ``count`` is both the block and shard count."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
        """Compute the size of ``docs`` and hash-partition them into blocks of about ``block_bytes`` of text.

        Block assignment depends only on a row's id and text, so a retried task rebuilds the same blocks.
        """
        n_bytes = (
            docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_BYTES)).first()[
                0
            ]
            or 0
        )
        n_blocks = max(parallelism(docs.sparkSession), -(-n_bytes // block_bytes))
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
        df = docs.withColumns(
            {
                "block": block_id,
                "text": F.arrow_udf(_compress_column, "binary")(utf8("text")),
            }
        )
        return cls(df.repartitionById(min(n_blocks, _MAX_TASKS), "block"), n_blocks)

    def documents(self) -> GroupedData:
        """Group the documents by block. All uses within a query reuse the same shuffle."""
        return self.rows.groupBy("block")

    def deal(self, df: DataFrame, id_column: str) -> GroupedData:
        """Repartition and group ``df`` by the block or shard id in ``id_column``."""
        return df.repartitionById(min(self.count, _MAX_TASKS), id_column).groupBy(
            id_column
        )


def compress(values: Iterable[bytes | np.ndarray]) -> pa.Array:
    """Compress each value with Zstandard, which reduces shuffle size by a third compared with Spark's own codec."""
    return pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, values), pa.binary()
    )


def decompress(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Lazily decompress the values produced by :func:`compress`."""
    return map(zstandard.ZstdDecompressor().decompress, values_of(column))


def shard_runs(shard_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in a sorted array of shard ids, and the offsets of their runs."""
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return shard_ids[starts].astype(np.int32), np.append(starts, len(shard_ids))


def pack(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Pack each range of rows delimited by ``row_offsets`` into a single binary value."""
    values = np.ascontiguousarray(values)
    byte_offsets = pa.array(
        row_offsets * (values.itemsize * int(np.prod(values.shape[1:]))), pa.int32()
    )
    data = pa.py_buffer(values.reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(row_offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array, and return it with the offsets of each value's elements."""
    sizes = pc.binary_length(column).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(
        b"".join(column.to_numpy(zero_copy_only=False)), dtype
    ), sizes_to_offsets(sizes)


def _compress_column(texts: pa.Array) -> pa.Array:
    return compress(values_of(texts))
