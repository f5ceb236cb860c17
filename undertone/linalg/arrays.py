"""Conversions between Arrow columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_contiguous(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert an ``array<double>`` column of equal-length vectors to a matrix with one vector per row."""
    values = to_contiguous(vectors).flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def to_bytes(matrix: np.ndarray) -> bytes:
    """Serialise a matrix to one binary value, which Spark can shuffle and store without per-element overhead."""
    return b"".join(
        [
            np.array(matrix.shape, np.int64),
            np.ravel(matrix).astype(np.float64, copy=False),
        ]
    )


def from_bytes(data: bytes | pa.Buffer) -> np.ndarray:
    return np.frombuffer(data, np.float64)[2:].reshape(np.frombuffer(data, np.int64, 2))


def factorize_keys(column: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """Return a column's distinct values in ascending order, and each row's index into them."""
    keys = pc.unique(column).sort()
    return keys, lookup_indices(column, keys)


def lookup_indices(values: ArrowColumn, keys: ArrowColumn) -> np.ndarray:
    return to_contiguous(pc.index_in(values, value_set=to_contiguous(keys))).to_numpy()


def group_indices_by_value(values: np.ndarray) -> list[tuple[int, np.ndarray]]:
    sorted_indices = np.argsort(values, kind="stable")
    group_starts = np.flatnonzero(np.diff(values[sorted_indices], prepend=-1))
    return list(
        zip(
            values[sorted_indices[group_starts]].tolist(),
            np.split(sorted_indices, group_starts[1:]),
        )
    )
