"""One block of a sparse matrix, as a task holds it."""

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from undertone.linalg.arrays import factorize_keys, group_indices_by_value

# How many dense entries are gathered at a time; small enough to stay in the processor's cache.
GATHER_CHUNK_ENTRIES = 1 << 16

CODEC = "zstd"


class SparseRows(NamedTuple):
    """Sparse rows laid out by length, so that a run of equally long rows multiplies as one array."""

    rows: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
    ) -> "SparseRows":
        lengths = np.bincount(rows)
        by_length = np.argsort(lengths, kind="stable")
        order = _stable_argsort(
            np.argsort(by_length).take(rows) << _max_bit_length(columns) | columns
        )
        return cls(
            by_length, lengths[by_length], columns.take(order), weights.take(order)
        )

    def transposed(self) -> "SparseRows":
        return SparseRows.of(
            self.columns, np.repeat(self.rows, self.lengths), self.weights
        )

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        product = np.zeros((len(self.rows), dense.shape[1]))
        for rows, weights, gathered in self._runs(dense):
            product[rows] = (weights @ gathered)[:, 0]
        return product

    def ratio_product(self, own: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """``(self / (own @ dense.T)) @ dense``, with the division done only where there are entries."""
        product = np.zeros_like(own)
        for rows, weights, gathered in self._runs(dense):
            fitted = own[rows, None] @ gathered.transpose(0, 2, 1)
            product[rows] = ((weights / fitted) @ gathered)[:, 0]
        return product

    def only(self, wanted: np.ndarray) -> "SparseRows":
        """The rows that a mask by row number selects."""
        rows = wanted[self.rows]
        entries = np.repeat(rows, self.lengths)
        return SparseRows(
            self.rows[rows],
            self.lengths[rows],
            self.columns[entries],
            self.weights[entries],
        )

    def split(
        self, parts: np.ndarray, places: np.ndarray
    ) -> dict[int, tuple[np.ndarray, "SparseRows"]]:
        """Given each column's part and its place there: by part, the rows that have entries in it, and those."""
        rows = np.repeat(self.rows, self.lengths)
        pieces = {}
        for part, entries in group_indices_by_value(parts[self.columns]):
            touched, numbers = np.unique(rows[entries], return_inverse=True)
            pieces[part] = touched, SparseRows.of(
                numbers, places[self.columns[entries]], self.weights[entries]
            )
        return pieces

    def _runs(
        self, dense: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of equally long rows: their numbers, their weights, and the dense rows of their columns."""
        dense, width = np.ascontiguousarray(dense), dense.shape[1]
        start = 0
        runs = np.unique(self.lengths, return_index=True, return_counts=True)
        for length, first, count in zip(*(run.tolist() for run in runs)):
            step = max(1, GATHER_CHUNK_ENTRIES // max(1, length * width))
            for at in range(first, first + count, step):
                rows = self.rows[at : min(at + step, first + count)]
                span = slice(start, start + len(rows) * length)
                gathered = dense.take(self.columns[span], axis=0).reshape(
                    len(rows), length, width
                )
                yield rows, self.weights[span].reshape(len(rows), 1, length), gathered
                start = span.stop

    def to_bytes(self) -> bytes:
        """Weights repeat, so each is kept once. Columns ascend within a row, so the gaps between them compress well."""
        values, codes = np.unique(self.weights, return_inverse=True)
        layout = np.concatenate([self.rows, self.lengths], dtype=np.int32)
        columns, codes = (
            part.astype(np.min_scalar_type(part.max(initial=0)))
            for part in (self.columns, codes)
        )
        header = np.array(
            [len(values), len(layout), len(codes), columns.itemsize, codes.itemsize],
            np.int64,
        )
        body = b"".join(
            map(
                _to_byte_planes,
                [values, _delta_encode(layout), _delta_encode(columns), codes],
            )
        )
        return b"".join([header, pa.compress(body, CODEC)])

    @classmethod
    def from_bytes(cls, data: bytes | pa.Buffer) -> "SparseRows":
        header = np.frombuffer(data, np.int64, 5)
        distinct, laid_out, entries, column_bytes, code_bytes = header.tolist()
        *ends, size = accumulate(
            [8 * distinct, 4 * laid_out, column_bytes * entries, code_bytes * entries]
        )
        parts = np.split(
            np.frombuffer(pa.decompress(data[header.nbytes :], size, CODEC), np.uint8),
            ends,
        )
        values, layout, columns, codes = map(
            _from_byte_planes, parts, ["f8", "i4", f"u{column_bytes}", f"u{code_bytes}"]
        )
        layout, columns = (gaps.cumsum(dtype=gaps.dtype) for gaps in (layout, columns))
        return cls(*np.split(layout, 2), columns, values.take(codes))


class Block(NamedTuple):
    """Some whole rows of a matrix, restricted to the columns they use, and their transpose."""

    by_row: SparseRows
    by_column: SparseRows

    def to_bytes(self) -> bytes:
        """Only the half with the longer runs of equal weights is stored, because the other one follows from it."""
        half = int(
            np.argmin(
                [np.count_nonzero(own.weights[1:] != own.weights[:-1]) for own in self]
            )
        )
        return self[half].to_bytes() + bytes([half])

    @classmethod
    def from_bytes(cls, data: bytes | pa.Buffer) -> "Block":
        stored = SparseRows.from_bytes(data[:-1])
        return (
            cls(stored.transposed(), stored)
            if data[-1]
            else cls(stored, stored.transposed())
        )


def build_block(entries: pa.Table) -> tuple[pa.Array, pa.Array, Block]:
    """Row keys, column keys and the block of a ``(row, column, weight)`` table, whatever its order."""
    row_keys, rows = factorize_keys(entries["row"])
    column_keys, columns = factorize_keys(entries["column"])
    weights = entries["weight"].to_numpy()
    block = Block(
        SparseRows.of(rows, columns, weights), SparseRows.of(columns, rows, weights)
    )
    return row_keys, column_keys, block


def _max_bit_length(numbers: np.ndarray) -> int:
    return int(numbers.max(initial=0)).bit_length()


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort``. Sorting keys that carry their own place, where that fits, is several times faster."""
    shift = len(keys).bit_length()
    if _max_bit_length(keys) + shift > 63:
        return np.argsort(keys, kind="stable")
    order = keys << shift
    order |= np.arange(len(keys))
    order.sort()
    order &= (1 << shift) - 1
    return order


def _delta_encode(numbers: np.ndarray) -> np.ndarray:
    """Differences that wrap around in the numbers' own type, as their running sum does."""
    return np.diff(numbers, prepend=numbers.dtype.type(0))


def _to_byte_planes(numbers: np.ndarray) -> bytes:
    """The first byte of every number, then the second, and so on, which puts similar bytes together."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _from_byte_planes(planes: np.ndarray, kind: str) -> np.ndarray:
    return (
        np.stack(np.split(planes, np.dtype(kind).itemsize), axis=1).view(kind).ravel()
    )
