"""Validation and query plan helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from siftworks.errors import InputError
from siftworks.session import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
BROADCAST_SETTING = "spark.siftworks.broadcast.maxBytes"
REPORT_ROWS = 100_000
_TASK_BYTES = 8 * 1024 * 1024


class ObservedMetrics:
    """Metrics collected while ``frame`` is written, avoiding an extra pass over the data."""

    def __init__(self, frame: DataFrame, **figures: Column):
        self._observation = Observation()
        figures = {"rows": F.count(F.lit(1)), **figures}
        self._names = list(figures)
        self.frame = frame.observe(
            self._observation, *[v.alias(k) for k, v in figures.items()]
        )

    def result(self) -> dict[str, Any]:
        """Return ``rows`` and the other metrics once ``frame`` has been written. Null or missing values become 0."""
        metrics = self._observation.get
        return {name: metrics.get(name) or 0 for name in self._names}


def materialize_counted(
    frame: DataFrame, **figures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and return it with its :class:`ObservedMetrics` result."""
    observed = ObservedMetrics(frame, **figures)
    return materialize(observed.frame), observed.result()


def checkpoint_and_check_size(
    frame: DataFrame, max_bytes: int | None = None
) -> tuple[DataFrame, bool]:
    """Checkpoint a DataFrame and check whether it fits in ``max_bytes`` (default: the session's broadcast limit)."""
    if max_bytes is None:
        max_bytes = int(
            frame.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
        )
    size = F.sum(
        F.octet_length(F.struct(*frame.columns).cast("string")) + 8 * len(frame.columns)
    )
    checkpointed_df, metrics = materialize_counted(frame, size=size)
    return checkpointed_df, metrics["size"] <= max_bytes


def broadcast_if_small(frame: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint only if it is small enough.

    Spark learns the size of an aggregate only after it has shuffled both sides of the join.
    Measuring first avoids shuffling the large side. Above ``max_bytes``, both sides are
    reshuffled so that Spark can split skewed partitions, which it cannot do in a
    join that reads directly from an aggregate.
    """
    checkpointed_df, is_small = checkpoint_and_check_size(frame, max_bytes)
    return F.broadcast(checkpointed_df) if is_small else checkpointed_df.hint("merge")


def require_columns(
    frame: DataFrame, columns: Iterable[str], dataset_name: str
) -> None:
    """Raise ``InputError`` listing any missing columns. Only inspects the schema."""
    missing = [column for column in columns if column not in frame.columns]
    if missing:
        raise InputError(f"Missing columns in {dataset_name}: {', '.join(missing)}.")


def with_columns_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but for expensive expressions that are filtered on or reused downstream.

    Catalyst inlines a column's expression into every filter on it and pushes that copy down to
    the scan. A single-row generator blocks the pushdown, so the expression is evaluated once per row.
    """
    fields = F.struct(*[value.alias(f"_{name}") for name, value in columns.items()])
    expanded_df = frame.select("*", F.inline(F.array(fields))).drop(*columns)
    return expanded_df.withColumnsRenamed({f"_{name}": name for name in columns})


def explode_rows(*row_specs: dict[str, Any]) -> Column:
    """Return a generator that explodes each input row into one row per dict of columns or literals."""
    structs = [
        F.struct(*[F.lit(v).alias(k) for k, v in row.items()]) for row in row_specs
    ]
    return F.inline(F.array(*structs))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, frames)


def small_frame(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a small single-partition DataFrame whose size is known to the optimizer. Missing keys become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def broadcast_frame(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Broadcast a bounded table as a DataFrame. Unlike ``createDataFrame``, this embeds no rows in the plan or tasks."""
    broadcast_table = spark.sparkContext.broadcast(table)

    def look_up_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from broadcast_table.value.take(batch["id"]).to_batches()

    row_ids_df = spark.range(len(table), numPartitions=1 + table.nbytes // _TASK_BYTES)
    return row_ids_df.mapInArrow(look_up_rows, from_arrow_schema(table.schema))


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return spark.createDataFrame([], schema).limit(0)


def fetch(
    frame: DataFrame, row_description: str, limit: int = REPORT_ROWS
) -> list[dict[str, Any]]:
    """Collect a small DataFrame as dicts, raising ``InputError`` if it has more than ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise InputError(f"There are more than {limit} {row_description}.")
    return [row.asDict(recursive=True) for row in rows]


def fetch_compressed(frame: DataFrame) -> pa.Table:
    """Collect a DataFrame of bounded size like ``toArrow``, compressing the batches for transfer."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({"stream": [sink.getvalue().to_pybytes()]})

    schema = to_arrow_schema(frame.schema)
    streams = frame.mapInArrow(compress, "stream binary").collect()
    tables = [pa.ipc.open_stream(row.stream).read_all().cast(schema) for row in streams]
    return pa.concat_tables([schema.empty_table(), *tables])
