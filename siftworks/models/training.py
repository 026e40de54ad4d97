"""Data-parallel training: rows stay on the executors, and only aggregates are returned to the driver.

MLlib rescales every feature to unit variance before optimizing. With an unscaled penalty, this
makes sparse text features converge very slowly, and MLlib needs about a hundred passes for each
dense model. The linear models therefore run their own optimizers on the sums computed here.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import batched, chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, CPickleSerializer, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from siftworks.functions.memory import release_memory, then_released
from siftworks.session import parallelism

MAX_ROWS_PER_TASK = 1_000_000
# Partial sums are reduced on the executors until the data left to collect is within these limits.
_FETCH_BYTES = 4 * 1024 * 1024
_FETCH_PARTS = 32


def task_count(
    spark: SparkSession, n_rows: int, fewest_rows: int, tasks_per_core: int = 4
) -> int:
    """Return the number of partitions to use for the training data.

    Each task emits partial sums on every pass, so ``fewest_rows`` per task and ``tasks_per_core``
    cap the count. ``MAX_ROWS_PER_TASK`` takes precedence, regardless of how many cores are available.
    """
    target_tasks = min(
        math.ceil(n_rows / fewest_rows), tasks_per_core * parallelism(spark)
    )
    return max(target_tasks, math.ceil(n_rows / MAX_ROWS_PER_TASK), 1)


def partition_deterministically(df: DataFrame, n_partitions: int) -> DataFrame:
    """Partition and sort by ``id`` so that the same rows always produce the same model."""
    return df.repartition(n_partitions, "id").sortWithinPartitions("id")


def one_by_one(elements: RDD) -> RDD:
    """Pickle elements individually so that ``zip`` reads them directly instead of copying them into batches of 100."""
    return elements.mapPartitions(then_released)._reserialize(CPickleSerializer())


class Blocks:
    """Training rows, packed once into NumPy blocks and cached on the executors that built them.

    Use as a context manager. Lost blocks are recomputed from ``df``. The blocks are stored in an
    RDD because only RDDs support tree reduction of one large array per task.
    """

    def __init__(self, df: DataFrame, pack: Callable[[pa.RecordBatch], Any]):
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {"block": pa.array([cloudpickle.dumps(pack(batch))], pa.binary())}
                )
            release_memory()

        packed_rdd = df.mapInArrow(pack_batches, "block binary").rdd.map(
            lambda row: row.block
        )
        self._blocks = one_by_one(packed_rdd).persist(StorageLevel.MEMORY_AND_DISK)
        self.spark = df.sparkSession
        self.n_tasks = packed_rdd.getNumPartitions()

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def spread(self, func: Callable[[Iterator], Iterable]) -> RDD:
        """Apply ``func`` to each partition's blocks and return an RDD of the elements it yields."""
        return self._blocks.mapPartitions(
            lambda blocks: func(map(cloudpickle.loads, blocks))
        )

    def each(self, func: Callable[[Iterator], Any]) -> list:
        """Apply ``func`` to each partition's blocks in one pass and collect one result per partition."""
        return self.spread(lambda blocks: [func(blocks)]).collect()

    def deliver(self, messages: RDD, func: Callable[[list, Iterator], Iterable]) -> RDD:
        """Shuffle ``(partition_id, message)`` pairs to their partitions without moving the blocks.

        Each non-empty partition yields the elements of ``func(partition_messages, blocks)``. The JVM must hold
        each element in memory whole, so the messages are split across as many leading blocks as possible.
        """
        block_counts = self._counts

        def align_with_blocks(partition_id: int, items: Iterator) -> list:
            items = list(items)
            n_blocks = block_counts[partition_id]
            return [
                *batched(items, math.ceil(len(items) / max(n_blocks, 1)) or 1),
                *[()] * n_blocks,
            ][:n_blocks]

        def process_partition(pairs: Iterator[tuple]) -> Iterator:
            partition_messages, leading_blocks = [], []
            for block, message_batch in pairs:
                leading_blocks.append(block)
                partition_messages.extend(message_batch)
                if not message_batch:
                    break
            if leading_blocks:
                yield from func(
                    partition_messages,
                    map(
                        cloudpickle.loads,
                        chain(leading_blocks, (block for block, _ in pairs)),
                    ),
                )

        aligned_rdd = (
            messages.partitionBy(self.n_tasks, int)
            .values()
            .mapPartitionsWithIndex(align_with_blocks)
        )
        return (
            self._blocks.zip(one_by_one(aligned_rdd))
            .mapPartitions(process_partition)
            .mapPartitions(then_released)
        )

    @cached_property
    def _counts(self) -> list[int]:
        return self.each(lambda blocks: sum(1 for _ in blocks))

    def total(
        self,
        accumulate: Callable[[Any, Any, np.ndarray], Any],
        params: Any,
        size: int,
        dtype: type = np.float64,
    ) -> tuple[np.ndarray, Any]:
        """Aggregate in one pass, where ``accumulate(block, params, sums)`` updates ``size`` sums in place.

        Its return values, such as a loss, are also summed, in double precision regardless of ``dtype``.
        """
        broadcast_params = self._blocks.context.broadcast(params)

        def sum_partition(blocks: Iterator[bytes]) -> list[tuple[np.ndarray, Any]]:
            sums = np.zeros(size, dtype)
            block_results = (
                accumulate(cloudpickle.loads(block), broadcast_params.value, sums)
                for block in blocks
            )
            return [(sums, sum(value for value in block_results if value is not None))]

        def merge_sums(
            a: tuple[np.ndarray, Any], b: tuple[np.ndarray, Any]
        ) -> tuple[np.ndarray, Any]:
            return a[0] + b[0], a[1] + b[1]

        fan_in = min(
            max(_FETCH_BYTES // (size * np.dtype(dtype).itemsize), 2), _FETCH_PARTS
        )
        depth = max(math.ceil(math.log(self.n_tasks, fan_in)), 1)
        try:
            return self._blocks.mapPartitions(sum_partition).treeReduce(
                merge_sums, depth
            )
        finally:
            broadcast_params.destroy()
