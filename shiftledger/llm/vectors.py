"""Helpers for working with Arrow vector columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors without nulls to a float64 matrix, zero-padding each row to `width`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def as_unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalize non-zero vectors, rescaling them first to avoid overflow and underflow."""
    matrix = as_matrix(vectors, width)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def highest(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of up to `count` top scores per row, highest score first."""
    if count >= scores.shape[1]:
        return np.argsort(-scores, axis=1)
    top_indices = np.argpartition(scores, -count, axis=1)[:, -count:]
    return gather_columns(
        top_indices, np.argsort(-gather_columns(scores, top_indices), axis=1)
    )


def gather_columns(matrix: np.ndarray, column_indices: np.ndarray) -> np.ndarray:
    """Gather values from each matrix row using the corresponding row of `column_indices`."""
    return np.take_along_axis(matrix, column_indices, axis=1)
