"""Embedding columns as NumPy matrices, for use inside Python tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def usable_rows(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and double-precision matrix of the vectors that are not null and
    hold finite numbers only.  Shorter vectors are filled up with zeros."""
    rows = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.asarray(column.value_lengths().fill_null(0))[rows].astype(np.int64)
    matrix = np.zeros((len(rows), int(lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    good = np.isfinite(matrix).all(axis=1) & (lengths > 0)
    return rows[good], matrix[good]


def as_wide(matrix: np.ndarray, width: int) -> np.ndarray:
    """The matrix with zero columns added up to ``width``."""
    return np.pad(matrix, ((0, 0), (0, max(0, width - matrix.shape[1]))))
