"""Conversions between Arrow list columns and numpy, for the code that runs inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def flat(lists: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The elements of all lists, end to end."""
    return (
        lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    ).flatten()


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    values = flat(lists).to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def as_lists(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Cut ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values))


def rows_as_lists(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    return as_lists(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The squared Euclidean distance from every row to every one of ``others``."""
    distances = rows @ (-2 * others.T)
    distances += (others**2).sum(axis=1)
    distances += (rows**2).sum(axis=1)[:, None]
    return np.maximum(distances, 0, out=distances)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Each row of scores as probabilities."""
    exponentials = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exponentials / exponentials.sum(axis=1, keepdims=True)
