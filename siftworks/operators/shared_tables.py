"""Chunked Arrow tables that any task can read, backed by broadcast variables or files in shared storage.

The Spark driver's JVM copies a broadcast several times in transit and then stores it. Files bypass the driver,
and tasks on the same host share the memory-mapped pages.
"""

from __future__ import annotations

import atexit
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from siftworks.functions.memory import release_memory, then_released
from siftworks.session import get_mounted_folder

_PIECE_BYTES = 4 << 20


def estimate_chunk_count(n_bytes: int) -> int:
    """Return the number of chunks for a table of approximately ``n_bytes``."""
    return max(math.ceil(n_bytes / _PIECE_BYTES), 1)


@dataclass(frozen=True)
class _ArrowFileChunk:
    """A chunk stored in an Arrow file, with a broadcast-like interface."""

    path: str

    @classmethod
    def write(cls, directory: str, table: pa.Table) -> _ArrowFileChunk:
        """Write ``table`` to a uniquely named file, so a retried task never overwrites a file in use."""
        path = f"{directory}/piece-{uuid.uuid4().hex}.arrow"
        with pa.OSFile(path, "wb") as sink, pa.ipc.new_file(
            sink, table.schema
        ) as writer:
            writer.write_table(table)
        return cls(path)

    @property
    def value(self) -> pa.Table:
        with pa.memory_map(self.path) as source:
            return pa.ipc.open_file(source).read_all()

    def destroy(self) -> None:
        Path(self.path).unlink(missing_ok=True)


@dataclass(frozen=True, eq=False)
class SharedTable:
    """A table stored as consecutive chunks. Chunk n holds the rows ``bounds[n]:bounds[n + 1]``."""

    schema: pa.Schema
    pieces: list[Broadcast | _ArrowFileChunk]
    bounds: list[int]

    @classmethod
    def of_pieces(
        cls, spark: SparkSession, schema: pa.Schema, tables: Iterable[pa.Table]
    ) -> SharedTable:
        """Build a shared table from ``tables``, broadcasting each one before fetching the next."""
        chunks, bounds = [], [0]
        for table in tables:
            chunks.append(spark.sparkContext.broadcast(table.cast(schema)))
            bounds.append(bounds[-1] + len(table))
        release_memory()
        return cls(schema, chunks, bounds)

    @classmethod
    def of_frame(cls, df: DataFrame, order: str, n_bytes: int) -> SharedTable:
        """Sort ``df`` (about ``n_bytes``) by the column ``order`` on the executors and broadcast it in chunks."""
        tables = map(
            _decompress_stream,
            _to_sorted_arrow_streams(df, order, n_bytes).toLocalIterator(),
        )
        return cls.of_pieces(df.sparkSession, to_arrow_schema(df.schema), tables)

    @classmethod
    def store_pieces(
        cls, spark: SparkSession, schema: pa.Schema, tables: RDD[pa.Table]
    ) -> SharedTable:
        """Write ``tables`` to files from the executors. The files are deleted on :meth:`close` or process exit.

        Falls back to broadcasting if there is only one partition or tasks cannot access the shared directory.
        """
        shared_dir = (
            get_mounted_folder(spark) if tables.getNumPartitions() > 1 else None
        )
        if shared_dir is None:
            return cls.of_pieces(spark, schema, tables.toLocalIterator())
        files = tables.map(
            lambda table: (
                _ArrowFileChunk.write(shared_dir, table.cast(schema)).path,
                len(table),
            )
        )
        row_counts = {
            _ArrowFileChunk(path): n_rows
            for path, n_rows in files.mapPartitions(then_released).collect()
        }
        for chunk in row_counts:
            atexit.register(chunk.destroy)
        return cls(schema, list(row_counts), [0, *accumulate(row_counts.values())])

    @classmethod
    def store_frame(cls, df: DataFrame, order: str, n_bytes: int) -> SharedTable:
        """Sort and chunk ``df`` as in :meth:`of_frame`, then store the chunks with :meth:`store_pieces`."""
        tables = _to_sorted_arrow_streams(df, order, n_bytes).rdd.map(
            _decompress_stream
        )
        return cls.store_pieces(df.sparkSession, to_arrow_schema(df.schema), tables)

    def followed_by(self, other: SharedTable) -> SharedTable:
        """Return the concatenation of this table and ``other``."""
        bounds = self.bounds + [len(self) + bound for bound in other.bounds[1:]]
        return SharedTable(self.schema, self.pieces + other.pieces, bounds)

    def __len__(self) -> int:
        return self.bounds[-1]

    def whole(self) -> pa.Table:
        """Load all chunks as one Arrow table in the calling process. Intended for use within tasks."""
        return pa.concat_tables(
            [chunk.value for chunk in self.pieces] or [self.schema.empty_table()]
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert to a DataFrame with one partition per chunk."""
        return self.map_pieces(
            spark, lambda chunk, _: chunk, from_arrow_schema(self.schema)
        )

    def map_pieces(
        self,
        spark: SparkSession,
        convert: Callable[[pa.Table, slice], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Build a DataFrame by applying ``convert`` to each chunk and its row range on the executors."""

        def convert_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in batch["id"].to_pylist():
                    yield from convert(
                        self.pieces[index].value, slice(*self.bounds[index : index + 2])
                    ).to_batches()

        return spark.range(
            len(self.pieces), numPartitions=len(self.pieces) or 1
        ).mapInArrow(convert_chunks, schema)

    def close(self) -> None:
        """Release all chunks across the cluster without waiting for garbage collection."""
        for chunk in self.pieces:
            chunk.destroy()


def _to_sorted_arrow_streams(df: DataFrame, order: str, n_bytes: int) -> DataFrame:
    n_chunks = estimate_chunk_count(n_bytes)
    partitioned = (
        df.repartitionByRange(n_chunks, order) if n_chunks > 1 else df.coalesce(1)
    )
    return partitioned.sortWithinPartitions(order).mapInArrow(
        _compress_batches, "stream binary"
    )


def _decompress_stream(row: Row) -> pa.Table:
    return pa.ipc.open_stream(row.stream).read_all()


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(pa.Table.from_batches(batches))
        yield pa.record_batch({"stream": [sink.getvalue().to_pybytes()]})
