"""Coefficients of a wide linear model, stored as a shared table with one row per class."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import SparkSession

from siftworks.functions.arrays import as_matrix, rows_as_lists
from siftworks.operators.shared_tables import SharedTable, estimate_chunk_count

_WEIGHTS = pa.schema({"label_id": pa.int64(), "weights": pa.list_(pa.float32())})


def weights_from_matrix(
    spark: SparkSession, coefficients: np.ndarray, label_ids: np.ndarray
) -> SharedTable:
    """Build the weights table from a local matrix whose rows correspond to ``label_ids``."""
    groups = _row_groups(len(label_ids), coefficients.nbytes)
    return SharedTable.of_pieces(
        spark,
        _WEIGHTS,
        (_build_weights_chunk(label_ids[rows], coefficients[rows]) for rows in groups),
    )


def weights_from_stripes(
    spark: SparkSession,
    stripes: RDD[np.ndarray],
    label_ids: np.ndarray,
    n_features: int,
) -> SharedTable:
    """Build the weights table from a matrix partitioned into consecutive column ranges, shuffling by class."""
    groups = _row_groups(len(label_ids), 4 * len(label_ids) * n_features)

    def split_stripe(stripe_id: int, blocks: Iterator[np.ndarray]) -> list[tuple]:
        return [
            (group_id, (stripe_id, block[rows]))
            for block in blocks
            for group_id, rows in enumerate(groups)
        ]

    def concat_stripes(group_id: int, slices: Iterator[tuple]) -> Iterator[pa.Table]:
        if by_stripe := dict(slices):
            yield _build_weights_chunk(
                label_ids[groups[group_id]],
                np.hstack([by_stripe[stripe_id] for stripe_id in sorted(by_stripe)]),
            )

    slices_rdd = (
        stripes.mapPartitionsWithIndex(split_stripe)
        .partitionBy(len(groups), int)
        .values()
    )
    return SharedTable.store_pieces(
        spark, _WEIGHTS, slices_rdd.mapPartitionsWithIndex(concat_stripes)
    )


def split_by_class(weights: SharedTable) -> list[np.ndarray]:
    """Return a zero-copy view of each class's coefficients."""
    return [
        row for chunk in weights.whole()["weights"].chunks for row in as_matrix(chunk)
    ]


def _row_groups(n_rows: int, n_bytes: int) -> list[np.ndarray]:
    return np.array_split(np.arange(n_rows), min(estimate_chunk_count(n_bytes), n_rows))


def _build_weights_chunk(label_ids: np.ndarray, coefficients: np.ndarray) -> pa.Table:
    return pa.table(
        [label_ids, rows_as_lists(coefficients.astype(np.float32))], schema=_WEIGHTS
    )
