"""Distributed training passes for models that are too wide to collect to the Spark driver on every pass."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
from pyspark import RDD, StorageLevel

from siftworks.functions.memory import then_released
from siftworks.models.training import Blocks, one_by_one
from siftworks.models.weights import weights_from_matrix, weights_from_stripes
from siftworks.operators.shared_tables import SharedTable
from siftworks.session import get_shared_folder
from siftworks.sources import storage

_STRIPE_BYTES = 3 << 20
# Up to this total size across all tasks, collecting the partial sums is faster than shuffling them.
_SMALL_BYTES = 1 << 20

# The stored state of one stripe, keyed by pass id.
StripeState = dict[int, Any]
# A matrix of sums per model column, and a few global totals.
Sums = tuple[np.ndarray, np.ndarray]


class Stripes:
    """A model partitioned by column into stripes, each with its own state, processed on the executors.

    Use as a context manager. The state of each pass is checkpointed to tolerate executor loss. It is also read
    from the checkpoint, because the retained passes are many times the model's size and would fill the executor
    heaps. A small model is kept on the driver as a single stripe.
    """

    def __init__(self, blocks: Blocks, n_columns: int, column_bytes: int):
        n_bytes = n_columns * column_bytes
        self._blocks, self._kept = blocks, {}
        self._is_small = n_bytes * blocks.n_tasks <= _SMALL_BYTES
        self._count = min(math.ceil(n_bytes / _STRIPE_BYTES), n_columns)
        self.last_pass = -1

    def __enter__(self) -> Stripes:
        get_shared_folder(self._blocks.spark)
        return self

    def __exit__(self, *_: object) -> None:
        self.keep_only([])

    def run(
        self,
        get_params: Callable[[StripeState], Any],
        aggregate: Callable[[list, Iterator], Sums],
        update: Callable[[StripeState, Sums], tuple[Any, Any]],
    ) -> list:
        """Run one pass over the training data and return a small summary from each stripe.

        Each data task receives the ``get_params`` output of all stripes and calls ``aggregate`` on its blocks. Each
        stripe then receives its columns of the total, from which ``update`` computes the state to store and a summary.
        """
        if self._is_small:
            params = [get_params(self._kept)]
            result, summary = update(
                self._kept,
                _total(self._blocks.each(lambda blocks: aggregate(params, blocks))),
            )
            summaries = [summary]
        else:
            n_stripes = self._count
            n_tasks = self._blocks.n_tasks

            def replicate_params(
                stripe_id: int, states: Iterator[StripeState]
            ) -> list[tuple]:
                return [
                    (task, (stripe_id, part))
                    for part in map(get_params, states)
                    for task in range(n_tasks)
                ]

            def compute_partial_sums(
                params: list[tuple], blocks: Iterator
            ) -> Iterable[tuple]:
                column_sums, totals = aggregate(
                    [part for _, part in sorted(params, key=lambda pair: pair[0])],
                    blocks,
                )
                return enumerate(
                    (part, totals)
                    for part in np.array_split(column_sums, n_stripes, axis=1)
                )

            params_rdd = (
                self._held()
                .mapPartitionsWithIndex(replicate_params)
                .mapPartitions(then_released)
            )
            partial_sums = (
                self._blocks.deliver(params_rdd, compute_partial_sums)
                .partitionBy(n_stripes, int)
                .values()
            )
            states_with_sums = self._held(
                one_by_one(
                    partial_sums.mapPartitions(lambda partition: [_total(partition)])
                )
            )
            result = one_by_one(
                states_with_sums.map(lambda state: update(state, state.pop(None)))
            )
            result.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
            summaries = result.values().collect()
            result.unpersist()
            states_with_sums.cleanShuffleDependencies()
        self.last_pass += 1
        self._kept[self.last_pass] = result
        return summaries

    def fetch(self, extract: Callable[[StripeState], Any]) -> list:
        """Apply ``extract`` to each stripe's state and collect the results, which should be small."""
        return (
            [extract(self._kept)] if self._is_small else self._each(extract).collect()
        )

    def weights(
        self,
        extract: Callable[[StripeState], np.ndarray],
        classes: np.ndarray,
        n_columns: int,
    ) -> SharedTable:
        """Build the coefficient table for ``classes``, calling ``extract`` to get each stripe's columns."""
        if self._is_small:
            return weights_from_matrix(self._blocks.spark, extract(self._kept), classes)
        return weights_from_stripes(
            self._blocks.spark, self._each(extract), classes, n_columns
        )

    def keep_only(self, pass_ids: Iterable[int]) -> None:
        """Drop the state and checkpoints of all passes not in ``pass_ids``."""
        for pass_id in self._kept.keys() - set(pass_ids):
            result = self._kept.pop(pass_id)
            if not self._is_small:
                storage.drop_checkpoint(self._blocks.spark, result)

    def _each(self, extract: Callable[[StripeState], Any]) -> RDD:
        return self._held().map(extract).mapPartitions(then_released)

    def _held(self, updates: RDD | None = None) -> RDD:
        """Return an RDD of each stripe's ``StripeState``, with its element of ``updates`` under the key None."""
        rdds = self._kept if updates is None else {**self._kept, None: updates}
        if not rdds:
            return self._blocks.spark.sparkContext.parallelize(
                [{}] * self._count, self._count
            )
        first_id, *remaining_ids = rdds
        zipped = rdds[first_id]
        for pass_id in remaining_ids:
            zipped = zipped.zip(rdds[pass_id])

        def unpack_state(nested: tuple) -> StripeState:
            entries = {}
            for pass_id in reversed(remaining_ids):
                nested, entries[pass_id] = nested
            entries[first_id] = nested
            return {
                pass_id: entry if pass_id is None else entry[0]
                for pass_id, entry in entries.items()
            }

        return zipped.map(unpack_state)


def _total(partial_sums: Iterable[Sums]) -> Sums:
    """Add the partial sums in double precision, so their order does not affect the single-precision result."""
    column_sums = totals = np.float64(0)
    for partial_columns, partial_totals in partial_sums:
        column_sums += partial_columns
        totals += partial_totals
    return column_sums.astype(np.float32), totals
