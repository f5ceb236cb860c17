"""An inverted-file product quantizer (IVF-PQ) for unit vectors (Jégou, Douze and Schmid 2011)."""

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np

SUBSPACE_DIMENSIONS = 4
CODEWORDS = 256

# K-means stops once an iteration reduces the squared error by less than this fraction.
TOLERANCE = 0.01

# Number of rows per block when computing distances to all centroids.
BLOCK_ROWS = 1024

# Tolerance for float32 rounding error.
ROUNDING = 1e-4


@dataclass(frozen=True)
class Quantizer:
    centres: np.ndarray
    # One codebook per subspace, used to quantize residuals (a vector minus its centroid).
    codebooks: np.ndarray
    # A vector probes every list whose centroid distance (halved squared L2) is within this margin of the nearest one.
    # Unlike a fixed probe count, this covers every list that a dense cluster of near-duplicates was split across.
    margin: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, threshold: float, recall: float
    ) -> "Quantizer":
        """Fit centroids and codebooks on most of the sample, and calibrate the probe margin on the held-out rows."""
        rng = np.random.default_rng(0)
        held_out, training = np.split(sample.astype(np.float32), [len(sample) // 8])
        centroids = _kmeans(training, lists, rng)
        residuals = _subvectors(
            training - centroids[_nearest_centroids(training, centroids)]
        )
        codebooks = np.stack(
            [_kmeans(subspace, CODEWORDS, rng) for subspace in residuals]
        )
        return cls(
            centroids,
            codebooks,
            _calibrate_probe_margin(
                held_out, training, centroids, threshold, recall, rng
            ),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the inverted list id, PQ code and L2 reconstruction error of each vector."""
        vectors = vectors.astype(np.float32)
        list_ids = _nearest_centroids(vectors, self.centres)
        residuals = _subvectors(vectors - self.centres[list_ids])
        codes = np.stack(
            [
                _nearest_centroids(subspace, codebook)
                for subspace, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return (
            list_ids,
            codes.T.astype(np.uint8, order="C"),
            np.sqrt((errors**2).sum(axis=(0, 2))),
        )

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return a mask of the lists (columns) each vector (row) probes, always including its assigned list."""
        return (
            _excess_distances(vectors.astype(np.float32), self.centres)
            <= self.margin + ROUNDING
        )

    def estimate(
        self, lists: np.ndarray, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric inner products of encoded vectors (rows) and ``queries`` (columns) by table lookup."""
        queries = queries.astype(np.float32)
        unique_lists, inverse = np.unique(lists, return_inverse=True)
        products = (self.centres[unique_lists] @ queries.T)[inverse]
        for codebook, subspace, code in zip(
            self.codebooks, _subvectors(queries), codes.T
        ):
            products += (codebook @ subspace.T)[code]
        return products


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows without overflow or underflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _calibrate_probe_margin(
    queries: np.ndarray,
    training: np.ndarray,
    centroids: np.ndarray,
    threshold: float,
    recall: float,
    rng: np.random.Generator,
) -> float:
    """Return the smallest probe margin that reaches the target recall on hard positive pairs.

    A pair is recalled when either vector probes the other's list. The target must be met on two sets of pairs: each
    query with its least similar true match in ``training``, found by brute force, and each query with a synthetic
    vector exactly at the threshold, in a direction in which the data varies.
    """
    if not len(queries) or queries.shape[1] == 1 or recall >= 1:
        return np.inf

    def compute_margins(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_excess = _excess_distances(left, centroids)
        right_excess = _excess_distances(right, centroids)
        rows = np.arange(len(left))
        return np.minimum(
            left_excess[rows, right_excess.argmin(axis=1)],
            right_excess[rows, left_excess.argmin(axis=1)],
        )

    observed_margins, synthetic_margins = [[0.0]], []
    for block in np.array_split(queries, ceil(8 * len(queries) / BLOCK_ROWS)):
        cosines = block @ training.T
        cosines[cosines < threshold] = np.inf
        has_match = np.isfinite(cosines.min(axis=1))
        observed_margins.append(
            compute_margins(
                block[has_match], training[cosines.argmin(axis=1)[has_match]]
            )
        )
    for block in _blocks(
        np.resize(queries, (max(len(queries), 2 * BLOCK_ROWS), queries.shape[1]))
    ):
        start, end = training[rng.integers(len(training), size=(2, len(block)))]
        direction = end - start + ROUNDING * rng.standard_normal(block.shape)
        orthogonal = unit_rows(
            direction - (direction * block).sum(axis=1, keepdims=True) * block
        )
        synthetic_margins.append(
            compute_margins(
                block, threshold * block + sqrt(1 - threshold**2) * orthogonal
            )
        )
    return max(
        np.quantile(np.concatenate(margins), recall, method="higher").item()
        for margins in (observed_margins, synthetic_margins)
    )


def _subvectors(vectors: np.ndarray) -> np.ndarray:
    """Split vectors into an array indexed by (subspace, row, dimension), zero-padding the last subspace."""
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % SUBSPACE_DIMENSIONS)])
    return np.ascontiguousarray(
        padded.reshape(len(vectors), -1, SUBSPACE_DIMENSIONS).swapaxes(0, 1)
    )


def _blocks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, ceil(len(vectors) / BLOCK_ROWS))


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return halved squared L2 distances, omitting the term that is constant across centroids."""
    return (centroids**2).sum(axis=1) / 2 - vectors @ centroids.T


def _excess_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = _distances(vectors, centroids)
    return distances - distances.min(axis=1, keepdims=True)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [_distances(block, centroids).argmin(axis=1) for block in _blocks(vectors)]
    )


def _kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = vectors[rng.permutation(len(vectors))[:num_clusters]]
    error = np.inf
    while True:
        assignments = _nearest_centroids(vectors, centroids)
        previous_error = error
        error = ((vectors - centroids[assignments]) ** 2).sum()
        if error >= (1 - TOLERANCE) * previous_error:
            return centroids
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in vectors.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
