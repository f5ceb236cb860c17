"""Executor-side cosine similarity between a block of query vectors and a stream of item vectors.

Queries are a table of ``query``, ``vector`` and, where needed, ``depth`` (top-k limit) or ``floor`` (minimum
score). Items are batches of ``item`` and ``vector``. Scores are computed in small matrix tiles, and only the
selected pairs are materialised as rows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from undertone.functions.vectors import NORM_EPSILON
from undertone.linalg.arrays import to_matrix

SCORE_DECIMALS = 6

# Scores that differ by more than this cannot tie after rounding.
TIE_SLACK = 2 * 10.0**-SCORE_DECIMALS

# NO_SCORE is the sentinel for an undefined cosine within a tile. Every valid cosine is above ANY_SCORE.
NO_SCORE = -3.0
ANY_SCORE = -2.0

# Maximum element-wise floating-point difference for two vectors to count as duplicates.
COPY_TOLERANCE = 1e-16

HISTOGRAM_BINS = 1024
TILE_SCORES = 1 << 19
TILE_ITEMS = 2048


class QueryBlock:
    """Normalised query vectors. A ``k``-dimensional query is compared with the first ``k`` dimensions of each item."""

    def __init__(self, queries: pa.Table):
        self._keys = queries["query"]
        dims = pc.list_value_length(queries["vector"]).to_numpy()
        self._groups = []
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            self._groups.append(
                (rows, *unit_rows(to_matrix(queries["vector"].take(rows)), 0.0))
            )

    def tiles(
        self, items: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """Yield ``(query row indices, item keys, cosine matrix)`` tiles covering all query-item pairs."""
        for item_offset in range(0, len(items), TILE_ITEMS):
            item_slice = items.slice(item_offset, TILE_ITEMS)
            matrix = to_matrix(item_slice["vector"])
            step = TILE_SCORES // len(item_slice)
            for rows, unit_queries, is_zero_query in self._groups:
                unit_items, is_zero_item = unit_rows(
                    matrix[:, : unit_queries.shape[1]], NORM_EPSILON
                )
                for start in range(0, len(rows), step):
                    scores = unit_queries[start : start + step] @ unit_items.T
                    scores[:, is_zero_item] = scores[
                        is_zero_query[start : start + step]
                    ] = NO_SCORE
                    yield rows[start : start + step], item_slice["item"], scores

    def named(self, table: pa.Table) -> list[pa.RecordBatch]:
        """Replace the row indices in a table's first column with the corresponding query keys."""
        return table.set_column(0, "query", self._keys.take(table[0])).to_batches()


def unit_rows(matrix: np.ndarray, epsilon: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised rows and a mask of those left unscaled because their norm is 0 or below ``epsilon``."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    is_zero = (norms < epsilon) | (norms == 0)
    return matrix / np.where(is_zero, 1.0, norms)[:, None], is_zero


def pairs_above_threshold(
    queries: pa.Table, items: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block = QueryBlock(queries)
    thresholds = queries["floor"].to_numpy()
    for batch in items:
        for rows, keys, scores in block.tiles(batch):
            yield from block.named(
                _pairs(rows, keys, scores, scores >= thresholds[rows, None])
            )


def top_k_pairs(
    queries: pa.Table, items: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``depth`` items per query, using the lowest retained score to prune later candidates."""
    queries = queries.take(pc.sort_indices(queries["depth"]))
    block = QueryBlock(queries)
    depth = queries["depth"].to_numpy()
    thresholds = np.full(len(queries), ANY_SCORE)
    candidates: list[pa.Table] = []
    for batch in items:
        for rows, keys, scores in block.tiles(
            _drop_excess_duplicates(batch, depth.max(initial=1))
        ):
            is_candidate = scores >= thresholds[rows, None]
            max_depth = depth[rows].max()
            if np.count_nonzero(is_candidate) > 4 * max_depth * len(rows):
                thresholds[rows] = np.maximum(
                    thresholds[rows], _top_k_lower_bound(scores, max_depth) - TIE_SLACK
                )
                is_candidate = scores >= thresholds[rows, None]
            candidates.append(_pairs(rows, keys, scores, is_candidate))
        if candidates:
            pairs, rows, ranks = _rank_pairs(pa.concat_tables(candidates))
            at_cutoff = ranks == depth[rows]
            thresholds[rows[at_cutoff]] = (
                pairs["score"].to_numpy()[at_cutoff] - TIE_SLACK
            )
            candidates = [pairs.filter(ranks <= depth[rows])]
    for pairs in candidates:
        yield from block.named(pairs)


def score_histograms(
    queries: pa.Table, items: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(query, floor, items)`` rows with the lower edge and item count of each non-empty score bin."""
    block = QueryBlock(queries)
    num_bins = HISTOGRAM_BINS
    counts = np.zeros((len(queries), num_bins), np.int64)
    for batch in items:
        for rows, _, scores in block.tiles(batch):
            bins = (
                ((scores + 1) * (num_bins / 2)).astype(np.int64).clip(0, num_bins - 1)
            )
            flat_indices = (bins + num_bins * np.arange(len(rows))[:, None])[
                scores > ANY_SCORE
            ]
            counts[rows] += np.bincount(
                flat_indices, minlength=num_bins * len(rows)
            ).reshape(-1, num_bins)
    rows, bins = np.nonzero(counts)
    yield from block.named(
        pa.table(
            {
                "row": rows,
                "floor": bins * (2 / num_bins) - 1,
                "items": counts[rows, bins],
            }
        )
    )


def _drop_excess_duplicates(items: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    """Drop duplicate vectors beyond the first ``depth`` by key. Ties are broken by key, so they cannot be hits."""
    matrix = to_matrix(items["vector"])
    fingerprints = matrix @ np.random.default_rng(0).standard_normal(matrix.shape[1])
    _, first_indices, bucket_ids, bucket_sizes = np.unique_all(
        fingerprints.astype(np.float32)
    )
    if bucket_sizes.max(initial=0) <= depth:
        return items
    keep_mask = np.ones(len(items), bool)
    for bucket_id in np.flatnonzero(bucket_sizes > depth):
        rows = np.flatnonzero(bucket_ids == bucket_id)
        reference = matrix[first_indices[bucket_id]]
        duplicates = rows[
            np.abs(matrix[rows] - reference).max(axis=1, initial=0) <= COPY_TOLERANCE
        ]
        keep_mask[
            duplicates[pc.sort_indices(items["item"].take(duplicates))[depth:]]
        ] = False
    return items.filter(keep_mask)


def _top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's ``k``-th highest score, using the maxima of strided column groups."""
    num_groups = min(scores.shape[1], max(8 * k, 256))
    maxima = (
        scores[:, : scores.shape[1] // num_groups * num_groups]
        .reshape(len(scores), -1, num_groups)
        .max(axis=1)
    )
    return np.partition(maxima, -k)[:, -k]


def _pairs(
    rows: np.ndarray, keys: pa.Array, scores: np.ndarray, keep_mask: np.ndarray
) -> pa.Table:
    flat_indices = np.flatnonzero(keep_mask)
    row_indices, col_indices = np.divmod(flat_indices, len(keys))
    values = scores.ravel()[flat_indices]
    score = pa.array(values.clip(-1, 1), mask=values < ANY_SCORE)
    return pa.table(
        {"row": rows[row_indices], "item": keys.take(col_indices), "score": score}
    )


def _rank_pairs(pairs: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the pairs sorted by query and rank, along with their query row indices and 1-based ranks."""
    rounded_scores = np.rint(pairs["score"].to_numpy() * 10.0**SCORE_DECIMALS).astype(
        np.int64
    )
    sort_keys = pa.table(
        {
            "place": (pairs["row"].to_numpy() << 32) - rounded_scores,
            "item": pairs["item"],
        }
    )
    pairs = pairs.take(
        pc.sort_indices(sort_keys, [("place", "ascending"), ("item", "ascending")])
    )
    rows = pairs["row"].to_numpy()
    return pairs, rows, np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
